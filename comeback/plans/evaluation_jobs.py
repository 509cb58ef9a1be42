"""Evaluation of stored scoring runs: matrices, reports, ROC curves, AUC and run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.operators import evaluation as ev
from comeback.sources import store
from comeback.sources.readers import read_model_runs, read_run_predictions

CONFUSION_COLUMNS = ["run_id", "true_class", "predicted_class", "rows"]
REPORT_COLUMNS = ["run_id", "class_label", "precision", "recall", "f1_score", "support", "accuracy"]
METRIC_COLUMNS = [
    "run_id",
    "model_name",
    "count_failed_orders",
    "split_data",
    "balance_classes",
    "rows",
    "accuracy",
    "f1_0",
    "f1_1",
    "auc",
]
# The stored run-metrics table: the metrics, every setting of the run and where its model is stored (null: none is).
STORED_METRICS_TYPES = {
    "run_id": "string",
    "model_name": "string",
    "count_failed_orders": "boolean",
    "split_data": "string",
    "balance_classes": "boolean",
    "random_seed": "int",
    "early_stopping_rounds": "int",
    "validation_data_size": "double",
    "inf_time_to_next_order": "int",
    "model_path": "string",
    "rows": "bigint",
    "accuracy": "double",
    "f1_0": "double",
    "f1_1": "double",
    "auc": "double",
}

DISTINCT_PREDICTIONS_SQL = "(SELECT DISTINCT run_id, customer_id, is_returning_customer, prediction, score FROM run_predictions)"


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.distinct_predictions(read_run_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of true versus predicted class for each stored run, zeros included."""
    return ev.confusion_matrix(_predictions(spark, tables_dir))


CONFUSION_MATRIX_SQL = f"""
WITH p AS {DISTINCT_PREDICTIONS_SQL},
runs AS (SELECT DISTINCT run_id FROM p),
grid AS (SELECT run_id, t, q FROM runs, (VALUES (0), (1)) a(t), (VALUES (0), (1)) b(q))
SELECT grid.run_id, CAST(grid.t AS INTEGER) AS true_class, CAST(grid.q AS INTEGER) AS predicted_class,
       CAST(count(p.run_id) AS BIGINT) AS rows
FROM grid LEFT JOIN p ON p.run_id = grid.run_id AND p.is_returning_customer = grid.t AND p.prediction = grid.q
GROUP BY ALL
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages, per run."""
    return ev.classification_report(_predictions(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH p AS {DISTINCT_PREDICTIONS_SQL},
c AS (SELECT run_id,
        count(*) FILTER (WHERE is_returning_customer = 0 AND prediction = 0) AS tn,
        count(*) FILTER (WHERE is_returning_customer = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE is_returning_customer = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE is_returning_customer = 1 AND prediction = 1) AS tp,
        count(*) AS n FROM p GROUP BY run_id),
m AS (SELECT run_id, n, tn + fp AS s0, fn + tp AS s1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT run_id, '0' AS class_label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support, acc AS accuracy FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, CAST(s1 AS BIGINT), acc FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT), acc FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT), acc FROM f
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each stored run's scores."""
    return ev.roc_auc(_predictions(spark, tables_dir))


ROC_AUC_SQL = f"""
WITH p AS {DISTINCT_PREDICTIONS_SQL},
runs AS (SELECT run_id, CAST(count(score) AS BIGINT) AS scored_rows FROM p GROUP BY run_id),
s AS (SELECT run_id, score, count(*) FILTER (WHERE is_returning_customer = 1) AS pos,
             count(*) FILTER (WHERE is_returning_customer <> 1) AS neg FROM p WHERE score IS NOT NULL GROUP BY run_id, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
             sum(pos) OVER (PARTITION BY run_id) AS tp, sum(neg) OVER (PARTITION BY run_id) AS tn FROM s),
a AS (SELECT run_id, CASE WHEN max(tp) > 0 AND max(tn) > 0 THEN sum(pos * (below + 0.5 * neg)) / (max(tp) * max(tn)) END AS auc
      FROM c GROUP BY run_id)
SELECT runs.run_id, runs.scored_rows, a.auc FROM runs LEFT JOIN a USING (run_id)
"""


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve per run from score bins, for runs too large to rank exactly."""
    return ev.approx_roc_auc(_predictions(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False- and true-positive rates at each distinct score threshold, per run."""
    return ev.roc_curve(_predictions(spark, tables_dir))


ROC_CURVE_SQL = f"""
WITH p AS (SELECT * FROM {DISTINCT_PREDICTIONS_SQL} WHERE score IS NOT NULL),
s AS (SELECT run_id, score, count(*) FILTER (WHERE is_returning_customer = 1) AS pos,
             count(*) FILTER (WHERE is_returning_customer <> 1) AS neg FROM p GROUP BY run_id, score),
c AS (SELECT run_id, score,
             sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS cp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS cn,
             sum(pos) OVER (PARTITION BY run_id) AS tp, sum(neg) OVER (PARTITION BY run_id) AS tn FROM s)
SELECT run_id, score AS threshold, cn / tn AS fpr, cp / tp AS tpr FROM c WHERE tp > 0 AND tn > 0
UNION ALL
SELECT DISTINCT run_id, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c WHERE tp > 0 AND tn > 0
"""


def metrics_with_params(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Run metrics joined to the tracked run parameters; runs without parameters drop out."""
    params = runs.select(*[c for c in runs.columns if c in STORED_METRICS_TYPES], F.lit(None).cast("string").alias("model_path"))
    return ev.run_metrics(predictions).join(params, "run_id", "inner").select(*STORED_METRICS_TYPES)


def store_run_metrics(spark: SparkSession, metrics: DataFrame, root: str | None = None) -> DataFrame:
    """Append metrics rows to the stored run-metrics table, replacing rows of rerun runs.

    Returns the stored rows of the runs just written, read back.
    """
    path = store.store_folder(spark, "run_metrics", root)
    columns = [F.col(name).cast(kind) for name, kind in STORED_METRICS_TYPES.items()]
    store.replace_partitions(metrics.select(*columns), path)
    return stored_run_metrics(spark, root).join(metrics.select("run_id").distinct(), "run_id", "left_semi")


def stored_run_metrics(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The run-metrics table: a row for every run that was ever recorded."""
    schema = ", ".join(f"{name} {kind}" for name, kind in STORED_METRICS_TYPES.items())
    return spark.read.schema(schema).parquet(store.store_folder(spark, "run_metrics", root)).select(*STORED_METRICS_TYPES)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics row per tracked, scored run, appended to the run-metrics table."""
    metrics = metrics_with_params(_predictions(spark, tables_dir), read_model_runs(spark, tables_dir))
    return store_run_metrics(spark, metrics).select(*METRIC_COLUMNS)


_RUN_METRICS_BODY = f"""
WITH r AS ({CLASSIFICATION_REPORT_SQL}),
a AS ({ROC_AUC_SQL}),
n AS (SELECT run_id, CAST(count(*) AS BIGINT) AS rows FROM {DISTINCT_PREDICTIONS_SQL} GROUP BY run_id),
m AS (SELECT run_id, max(accuracy) AS accuracy,
             max(f1_score) FILTER (WHERE class_label = '0') AS f1_0,
             max(f1_score) FILTER (WHERE class_label = '1') AS f1_1 FROM r GROUP BY run_id)
SELECT m.run_id, mr.model_name, mr.count_failed_orders, mr.split_data, mr.balance_classes, n.rows,
       m.accuracy, m.f1_0, m.f1_1, a.auc
FROM m JOIN n USING (run_id) JOIN a USING (run_id) JOIN model_runs mr ON mr.run_id = m.run_id
"""
RUN_METRICS_SQL = _RUN_METRICS_BODY


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished, active tracked runs ranked by AUC, then class-1 F1, then run id."""
    runs = read_model_runs(spark, tables_dir)
    metrics = metrics_with_params(_predictions(spark, tables_dir), runs)
    finished = runs.where((F.col("status") == "FINISHED") & (F.col("lifecycle_stage") == "active")).select("run_id")
    kept = metrics.join(finished, "run_id", "left_semi")
    # One row per tracked run: the unpartitioned window ranks a small table.
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("f1_1").desc(), F.col("run_id").asc())
    return kept.select(
        "run_id", "model_name", "auc", "f1_1", "accuracy", F.row_number().over(order).cast("int").alias("position")
    )


MODEL_COMPARISON_SQL = f"""
WITH m AS ({_RUN_METRICS_BODY})
SELECT m.run_id, m.model_name, m.auc, m.f1_1, m.accuracy,
       CAST(row_number() OVER (ORDER BY m.auc DESC NULLS LAST, m.f1_1 DESC, m.run_id) AS INTEGER) AS position
FROM m JOIN model_runs r ON r.run_id = m.run_id WHERE r.status = 'FINISHED' AND r.lifecycle_stage = 'active'
"""


def store_evaluation(spark: SparkSession, predictions: DataFrame, root: str | None = None) -> tuple[str, str]:
    """Write per-run confusion matrices and reports; rewriting a run replaces its rows."""
    cm_path = store.store_folder(spark, "confusion_matrices", root)
    report_path = store.store_folder(spark, "classification_reports", root)
    store.replace_partitions(ev.confusion_matrix(predictions), cm_path)
    store.replace_partitions(ev.classification_report(predictions), report_path)
    return cm_path, report_path


def evaluation_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each run's confusion matrix and report as tables, and read the matrices back."""
    preds = _predictions(spark, tables_dir)
    cm_path, _ = store_evaluation(spark, preds)
    written = preds.select("run_id").distinct()
    return store.read_partitioned(spark, cm_path, CONFUSION_COLUMNS).join(written, "run_id", "left_semi")


EVALUATION_SINK_SQL = CONFUSION_MATRIX_SQL
