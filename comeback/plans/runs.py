"""Whole evaluation runs: features, model, customer scores, evaluation and stored results.

A run reads its inputs under their declared schemas, takes the feature table
from the feature store (building it when needed), scores the labelled
customers, and stores the confusion matrix, the classification report and one
run-metrics row keyed by a fresh run id. Model runs also store the fitted model
with its feature list and vocabulary.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators import evaluation as ev
from comeback.operators import features as feats
from comeback.plans import evaluation_jobs, feature_jobs
from comeback.session import new_run_id
from comeback.sources import store
from comeback.sources.readers import read_customer_labels


@dataclass(frozen=True)
class RunSettings:
    """What a training run can be told; every setting is stored with the run's metrics.

    ``inf_time_to_next_order`` is the number of hours that stands for a missing
    next order when the regressor is trained.
    """

    random_seed: int = 42
    split_data: str = "chronological"
    validation_data_size: float = 0.2
    early_stopping_rounds: int = 20
    inf_time_to_next_order: int = 20000
    count_failed_orders: bool = False
    balance_classes: bool = True


@dataclass
class RunResult:
    """A finished run. Runs that split their rows also say how many trained and validated."""

    run_id: str
    model_name: str
    predictions: DataFrame
    metrics: DataFrame
    train_rows: int | None = None
    validation_rows: int | None = None


def store_predictions(spark: SparkSession, run_id: str, predictions: DataFrame, store_root: str | None = None) -> DataFrame:
    """Write a run's customer scores to a folder of their own and read them back."""
    path = f"{store.store_folder(spark, 'predictions', store_root)}/run_id={run_id}"
    predictions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def record_run(
    spark: SparkSession,
    run_id: str,
    predictions: DataFrame,
    model_name: str,
    settings: RunSettings,
    store_root: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Store the run's matrix and report and append its metrics row, which says where its model is; return that row."""
    tagged = predictions.select(F.lit(run_id).alias("run_id"), "customer_id", "is_returning_customer", "prediction", "score")
    evaluation_jobs.store_evaluation(spark, tagged, store_root)
    metrics = ev.run_metrics(tagged).withColumns(
        {"model_name": F.lit(model_name), "model_path": F.lit(model_path), **{name: F.lit(value) for name, value in asdict(settings).items()}}
    )
    return evaluation_jobs.store_run_metrics(spark, metrics, store_root)


def baseline_run(
    spark: SparkSession,
    tables_dir: str,
    settings: RunSettings = RunSettings(),
    store_root: str | None = None,
) -> RunResult:
    """The rule-baseline run: a return is predicted when the latest kept order is not the first."""
    table, _ = feature_jobs.materialize(spark, tables_dir, count_failed=settings.count_failed_orders, store_root=store_root)
    scoring = feats.scoring_set(read_customer_labels(spark, tables_dir), table)
    run_id = new_run_id()
    predictions = store_predictions(spark, run_id, feature_jobs.baseline_predictions(scoring), store_root)
    metrics = record_run(spark, run_id, predictions, "Baseline", unsplit(settings), store_root)
    return RunResult(run_id, "Baseline", predictions, metrics)


def unsplit(settings: RunSettings) -> RunSettings:
    """The settings of a model that uses all rows as they are: no split, no class balancing."""
    return replace(settings, split_data="none", balance_classes=False)


def baseline_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rule-baseline run in the default mode; returns its confusion matrix."""
    result = baseline_run(spark, tables_dir)
    tagged = result.predictions.withColumn("run_id", F.lit(result.run_id))
    return ev.confusion_matrix(tagged)


BASELINE_EVALUATION_RUN_SQL = f"""
WITH p AS ({feature_jobs.PREDICT_BASELINE_SQL}),
grid AS (SELECT t, q FROM (VALUES (0), (1)) a(t), (VALUES (0), (1)) b(q))
SELECT CAST(grid.t AS INTEGER) AS true_class, CAST(grid.q AS INTEGER) AS predicted_class, CAST(count(p.customer_id) AS BIGINT) AS rows
FROM grid LEFT JOIN p ON p.is_returning_customer = grid.t AND p.prediction = grid.q
GROUP BY ALL
"""
