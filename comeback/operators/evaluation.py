"""Evaluation of binary predictions: confusion matrix, per-class report, ROC curve and AUC.

Inputs are prediction tables with ``run_id, customer_id, is_returning_customer,
prediction, score`` (score may be null). Every metric is an aggregate grouped
by run, so many runs are evaluated in one pass and no run is collected to the
driver. Exact repeated rows count once, via ``distinct_predictions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.operators.ranges import running_totals

RUN = "run_id"
TRUTH = "is_returning_customer"
PRED = "prediction"
SCORE = "score"


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Drop exact repeated rows; rows that differ in any column all stay."""
    return predictions.dropDuplicates([RUN, "customer_id", TRUTH, PRED, SCORE])


def _safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 (an undefined ratio is 0)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def outcome_counts(predictions: DataFrame) -> DataFrame:
    """Per run: true negatives, false positives, false negatives and true positives."""
    t, p = F.col(TRUTH), F.col(PRED)
    return predictions.groupBy(RUN).agg(
        F.count_if((t == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((t == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((t == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((t == 1) & (p == 1)).cast("long").alias("tp"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Four rows per run, one per (true_class, predicted_class), zero counts included."""
    counts = outcome_counts(predictions)
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"), F.col(name).alias("rows"))
            for t, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(RUN, F.inline(cells)).select(
        RUN,
        F.col("true_class").cast("int"),
        F.col("predicted_class").cast("int"),
        F.col("rows").cast("long"),
    )


def _class_metrics(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    return counts.select(
        RUN,
        "rows",
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        _safe_div(2 * p0 * r0, p0 + r0).alias("f1_0"),
        (tn + fp).alias("support_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        _safe_div(2 * p1 * r1, p1 + r1).alias("f1_1"),
        (fn + tp).alias("support_1"),
        _safe_div(tn + tp, F.col("rows")).alias("accuracy"),
    )


def run_scores(predictions: DataFrame) -> DataFrame:
    """Per run: rows, accuracy and both F1 scores."""
    m = _class_metrics(outcome_counts(predictions))
    return m.select(RUN, "rows", "accuracy", "f1_0", "f1_1")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, macro and weighted averages."""
    m = _class_metrics(outcome_counts(predictions))
    w0 = _safe_div(F.col("support_0"), F.col("rows"))
    w1 = _safe_div(F.col("support_1"), F.col("rows"))

    def line(label: str, prec: Column, rec: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("class_label"),
            prec.alias("precision"),
            rec.alias("recall"),
            f1.alias("f1_score"),
            support.cast("long").alias("support"),
        )

    c = F.col
    lines = F.array(
        line("0", c("precision_0"), c("recall_0"), c("f1_0"), c("support_0")),
        line("1", c("precision_1"), c("recall_1"), c("f1_1"), c("support_1")),
        line(
            "macro avg",
            (c("precision_0") + c("precision_1")) / 2,
            (c("recall_0") + c("recall_1")) / 2,
            (c("f1_0") + c("f1_1")) / 2,
            c("rows"),
        ),
        line(
            "weighted avg",
            c("precision_0") * w0 + c("precision_1") * w1,
            c("recall_0") * w0 + c("recall_1") * w1,
            c("f1_0") * w0 + c("f1_1") * w1,
            c("rows"),
        ),
    )
    return m.select(RUN, "accuracy", F.inline(lines)).select(
        RUN, "class_label", "precision", "recall", "f1_score", "support", "accuracy"
    )


def _score_counts(predictions: DataFrame) -> DataFrame:
    """Per run and distinct score: positives and negatives holding that score."""
    scored = predictions.where(F.col(SCORE).isNotNull())
    return scored.groupBy(RUN, SCORE).agg(
        F.count_if(F.col(TRUTH) == 1).cast("long").alias("pos"),
        F.count_if(F.col(TRUTH) != 1).cast("long").alias("neg"),
    )


def cumulative_from_top(score_counts: DataFrame) -> DataFrame:
    """Add positives and negatives scoring at or above each distinct score, and those of the whole run."""
    return running_totals(score_counts, SCORE, ["pos", "neg"], group=RUN, descending=True).select(
        RUN,
        SCORE,
        "pos",
        "neg",
        F.col("pos_so_far").alias("pos_at_or_above"),
        F.col("neg_so_far").alias("neg_at_or_above"),
        F.col("pos_total").alias("positives"),
        F.col("neg_total").alias("negatives"),
    )


def calibration(predictions: DataFrame, groups: int = 10) -> DataFrame:
    """Mean score beside the observed return rate for each score decile of each run.

    A row's decile follows from the share of the run's rows with a strictly lower score.
    """
    counted = cumulative_from_top(_score_counts(predictions))
    size, rows = F.col("positives") + F.col("negatives"), F.col("pos") + F.col("neg")
    lower = size - F.col("pos_at_or_above") - F.col("neg_at_or_above")
    decile = (F.floor((lower * groups - F.pmod(lower * groups, size)) / size) + 1).cast("int")
    return counted.groupBy(RUN, decile.alias("decile")).agg(
        F.sum(rows).alias("rows"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        (F.sum(F.col(SCORE) * rows) / F.sum(rows)).alias("mean_score"),
        (F.sum("pos") / F.sum(rows)).alias("return_rate"),
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """False- and true-positive rates at each distinct score, plus the origin, per run.

    Runs whose scored rows lack a class give no rows.
    """
    cum = cumulative_from_top(_score_counts(predictions)).where(
        (F.col("positives") > 0) & (F.col("negatives") > 0)
    )
    points = cum.select(
        RUN,
        F.col(SCORE).alias("threshold"),
        (F.col("neg_at_or_above") / F.col("negatives")).alias("fpr"),
        (F.col("pos_at_or_above") / F.col("positives")).alias("tpr"),
    )
    origins = cum.select(RUN).distinct().select(
        RUN, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(origins)


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Exact AUC per run: P(random positive outscores random negative), ties one half.

    ``scored_rows`` counts rows with a score; ``auc`` is null when the run has
    no scored positive or no scored negative.
    """
    runs = predictions.groupBy(RUN).agg(F.count(SCORE).cast("long").alias("scored_rows"))
    cum = cumulative_from_top(_score_counts(predictions))
    # Each positive at score s beats the negatives below s and ties those at s.
    below = F.col("negatives") - F.col("neg_at_or_above")
    area = cum.groupBy(RUN).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("_wins"),
        F.first("positives").alias("_p"),
        F.first("negatives").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    return runs.join(area.select(RUN, auc.alias("auc")), RUN, "left").select(RUN, "scored_rows", "auc")


def approx_roc_auc(predictions: DataFrame, bins: int = 500) -> DataFrame:
    """AUC per run from score histograms: one aggregate per (run, bin), no sort of rows.

    Bins hold about equally many rows, and a score heavy enough to be a bin's
    edge has a bin of its own. Different scores in one bin count as ties; as the
    larger class has at most about 2 / ``bins`` of its rows there, the error
    stays near 1 / ``bins`` wherever the scores lie.
    """
    scored = predictions.where(F.col(SCORE).isNotNull())
    shares = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    edges = scored.groupBy(RUN).agg(F.array_distinct(F.percentile_approx(SCORE, shares, 20 * bins)).alias("_edges"))
    below_score = F.size(F.filter("_edges", lambda edge: edge < F.col(SCORE)))
    on_edge = F.array_contains("_edges", F.col(SCORE)).cast("int")
    # One row of edges per run.
    hist = scored.join(F.broadcast(edges), RUN).groupBy(RUN, (2 * below_score + on_edge).alias("_bin")).agg(
        F.count_if(F.col(TRUTH) == 1).alias("pos"), F.count_if(F.col(TRUTH) != 1).alias("neg")
    )
    below = Window.partitionBy(RUN).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = hist.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    area = with_below.groupBy(RUN).agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * F.lit(0.5))).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    runs = predictions.groupBy(RUN).agg(F.count(SCORE).cast("long").alias("scored_rows"))
    return runs.join(area.select(RUN, auc.alias("auc")), RUN, "left").select(RUN, "scored_rows", "auc")


def run_metrics(predictions: DataFrame) -> DataFrame:
    """Per run: rows, accuracy, both F1 scores and AUC (null without scores)."""
    scores = run_scores(predictions)
    auc = roc_auc(predictions).select(RUN, "auc")
    return scores.join(auc, RUN, "left")
