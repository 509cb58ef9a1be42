"""Metric answers from a stored confusion matrix and its logged metrics."""

import pytest
from pyspark.sql import functions as F

from comeback.operators import evaluation as ev


def _expand(spark, run_id, counts):
    parts = []
    for (t, p), n in counts.items():
        parts.append(
            spark.range(n).select(
                F.lit(run_id).alias("run_id"),
                F.concat(F.lit(f"c{t}{p}-"), F.col("id").cast("string")).alias("customer_id"),
                F.lit(t).cast("int").alias("is_returning_customer"),
                F.lit(p).cast("int").alias("prediction"),
                F.lit(None).cast("double").alias("score"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_published_matrix_metrics(spark):
    preds = _expand(spark, "r", {(0, 0): 156802, (0, 1): 33116, (1, 0): 24912, (1, 1): 30105})
    scores = ev.run_scores(preds).first()
    assert scores["accuracy"] == pytest.approx(0.7630881662481883, abs=1e-12)
    assert scores["f1_0"] == pytest.approx(0.8438562879407585, abs=1e-12)
    assert scores["f1_1"] == pytest.approx(0.5092271520154265, abs=1e-12)
    report = {r["class_label"]: r for r in ev.classification_report(preds).collect()}
    assert round(report["macro avg"]["precision"], 2) == 0.67
    assert round(report["macro avg"]["recall"], 2) == 0.69
    assert round(report["macro avg"]["f1_score"], 2) == 0.68
    assert round(report["weighted avg"]["precision"], 2) == 0.78
    assert round(report["weighted avg"]["recall"], 2) == 0.76
    assert round(report["weighted avg"]["f1_score"], 2) == 0.77


def test_undefined_ratios_are_zero(spark):
    preds = _expand(spark, "r", {(0, 0): 8158, (1, 0): 7734})
    scores = ev.run_scores(preds).first()
    assert scores["f1_1"] == 0.0
    cells = {(r["true_class"], r["predicted_class"]): r["rows"] for r in ev.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 8158, (0, 1): 0, (1, 0): 7734, (1, 1): 0}


def test_auc_ties_count_half_and_curve_area(spark):
    # Made-up scores with ties across classes.
    rows = [("r", f"c{i}", t, 0, s) for i, (t, s) in enumerate([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.2), (0, 0.5), (1, 0.1)])]
    preds = spark.createDataFrame(rows, "run_id string, customer_id string, is_returning_customer int, prediction int, score double")
    auc = ev.roc_auc(preds).first()["auc"]
    wins = 0.0
    pos = [s for _, _, t, _, s in rows if t == 1]
    neg = [s for _, _, t, _, s in rows if t == 0]
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    curve = sorted(
        ((r["fpr"], r["tpr"]) for r in ev.roc_curve(preds).collect()),
    )
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:]))
    assert area == pytest.approx(auc, abs=1e-12)
    assert ev.approx_roc_auc(preds).first()["auc"] == pytest.approx(auc, abs=0.005)


def test_single_class_run_has_no_auc(spark):
    rows = [("r", "a", 1, 1, 0.4), ("r", "b", 1, 0, 0.3)]
    preds = spark.createDataFrame(rows, "run_id string, customer_id string, is_returning_customer int, prediction int, score double")
    assert ev.roc_auc(preds).first()["auc"] is None
    assert ev.roc_curve(preds).count() == 0


def test_stored_evaluation_replaces_only_rewritten_runs(spark):
    import tempfile

    from comeback.plans import evaluation_jobs

    root = tempfile.mkdtemp(prefix="eval-")
    schema = "run_id string, customer_id string, is_returning_customer int, prediction int, score double"
    first = spark.createDataFrame([("a", "x", 1, 1, None), ("b", "y", 0, 1, None)], schema)
    cm_path, report_path = evaluation_jobs.store_evaluation(spark, first, root)
    again = spark.createDataFrame([("a", "x", 1, 0, None)], schema)
    evaluation_jobs.store_evaluation(spark, again, root)
    cm = {
        (r["run_id"], r["true_class"], r["predicted_class"]): r["rows"]
        for r in spark.read.parquet(cm_path).collect()
    }
    assert cm[("a", 1, 0)] == 1 and cm[("a", 1, 1)] == 0
    assert cm[("b", 0, 1)] == 1
    reports = spark.read.parquet(report_path)
    assert reports.select("run_id").distinct().count() == 2
