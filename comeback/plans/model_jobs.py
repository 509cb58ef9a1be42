"""Model jobs: training, early stopping, importance, customer scores and stored models."""

from __future__ import annotations

import json
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.operators import features as feats
from comeback.operators import history, models, splits
from comeback.plans import evaluation_jobs, feature_jobs, runs, stream_jobs
from comeback.plans.runs import RunSettings
from comeback.session import new_run_id
from comeback.sources import store
from comeback.sources.readers import read_customer_labels, read_order_log, table_path
from comeback.streaming import feed


def _scratch_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Training and scoring results are read several times; write them once."""
    return store.write_scratch(spark, df, name)


@dataclass
class Prepared:
    table: DataFrame
    vocabulary: feats.Vocabulary
    features: list[str]
    train: DataFrame
    valid: DataFrame


def prepare_boosted(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "classifier",
    settings: RunSettings = RunSettings(),
) -> Prepared:
    """Feature table, fixed feature list, split, weights and target, written once for training."""
    seed, fraction, split_data = settings.random_seed, settings.validation_data_size, settings.split_data
    table, vocab = feature_jobs.materialize(spark, tables_dir, count_failed=settings.count_failed_orders)
    features = feats.select_features(table)
    prepared = models.fill_gap(table, models.TREE_MISSING_GAP)
    if kind == "regressor":
        prepared = prepared.withColumn(
            "target_hours",
            F.coalesce(F.col("time_to_next_order"), F.lit(settings.inf_time_to_next_order).cast("long")),
        ).withColumn("_target", F.col("target_hours").cast("double"))
    if split_data == "chronological":
        split = splits.split_chronological(prepared, fraction)
    elif split_data in ("normal", "random"):
        split = (
            splits.split_stratified(prepared, models.LABEL, fraction, seed)
            if kind == "classifier"
            else splits.split_random(prepared, fraction, seed)
        )
    else:
        raise ValueError(f"unknown split {split_data!r}; use 'chronological' or 'normal'")
    if kind == "classifier":
        split = feature_jobs.with_class_weights(split, settings.balance_classes)
    written = _scratch_table(spark, split, f"{kind}-split")
    return Prepared(
        table,
        vocab,
        features,
        written.where(~F.col(splits.SPLIT_COL)),
        written.where(F.col(splits.SPLIT_COL)),
    )


def boosted_classifier(
    spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()
) -> tuple[Prepared, models.BoostedFit]:
    prep = prepare_boosted(spark, tables_dir, "classifier", settings)
    fit = models.fit_boosted(
        prep.train,
        prep.valid,
        prep.features,
        "classifier",
        weighted=settings.balance_classes,
        seed=settings.random_seed,
        patience=settings.early_stopping_rounds,
    )
    return prep, fit


def boosted_regressor(
    spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()
) -> tuple[Prepared, models.BoostedFit]:
    prep = prepare_boosted(spark, tables_dir, "regressor", settings)
    fit = models.fit_boosted(
        prep.train,
        prep.valid,
        prep.features,
        "regressor",
        label="_target",
        seed=settings.random_seed,
        patience=settings.early_stopping_rounds,
    )
    return prep, fit


def train_boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on the order-level label, scored on the chronological validation part."""
    prep, fit = boosted_classifier(spark, tables_dir)
    scored = models.positive_score(fit.model.transform(prep.valid))
    return scored.select("customer_id", "order_time", "customer_order_rank", models.LABEL, "prediction", "score")


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round training and validation loss, with the kept round flagged."""
    _, fit = boosted_classifier(spark, tables_dir)
    rows = [(r, tr, va, r == fit.rounds) for r, tr, va in fit.curve]
    return spark.createDataFrame(rows, "round int, train_loss double, validation_loss double, is_best boolean")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of split nodes using each feature in the kept boosted classifier."""
    _, fit = boosted_classifier(spark, tables_dir)
    return spark.createDataFrame(models.split_counts(fit.model, fit.features), "feature string, splits bigint")


def train_boosted_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted regression trees on hours to the next order, scored on the validation part."""
    prep, fit = boosted_regressor(spark, tables_dir)
    scored = fit.model.transform(prep.valid)
    return scored.select(
        "customer_id", "order_time", "customer_order_rank", "target_hours", F.col("prediction").alias("predicted_hours")
    )


def regressor_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of split nodes using each feature in the kept boosted regressor, stored with the model."""
    prep, fit = boosted_regressor(spark, tables_dir)
    path = save_model(spark, fit.model, fit.features, prep.vocabulary, models.TREE_MISSING_GAP, "boosted_regressor")
    counts = spark.createDataFrame(models.split_counts(fit.model, fit.features), "feature string, splits bigint")
    counts.coalesce(1).write.parquet(f"{path}/split_counts")
    return spark.read.parquet(f"{path}/split_counts")


def _scoring(spark: SparkSession, tables_dir: str, table: DataFrame, fill: float) -> DataFrame:
    return models.fill_gap(feats.scoring_set(read_customer_labels(spark, tables_dir), table), fill)


def customer_scores(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    scored = models.positive_score(model.transform(scoring))
    return scored.select("customer_id", models.LABEL, "prediction", "score")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and positive-class probability per labelled customer from the boosted classifier."""
    prep, fit = boosted_classifier(spark, tables_dir)
    return customer_scores(fit.model, _scoring(spark, tables_dir, prep.table, models.TREE_MISSING_GAP))


def save_model(spark: SparkSession, model: PipelineModel, features: list[str], vocabulary: feats.Vocabulary, fill: float, name: str) -> str:
    """Store a fitted pipeline with its feature list, vocabulary and gap fill value."""
    path = f"{store.store_folder(spark, 'models')}/{name}-{uuid.uuid4().hex}"
    model.write().save(f"{path}/pipeline")
    meta = json.dumps({"features": features, "vocabulary": vocabulary.to_json(), "gap_fill": fill})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/metadata")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), meta


def stored_classifier(spark: SparkSession, tables_dir: str) -> str:
    """Where the default boosted classifier of this order log is stored; fitted first if it isn't yet."""
    catalog = f"{store.store_folder(spark, 'models')}/_catalog"
    log_path = table_path(tables_dir, "order_log")
    params = {"model": "boosted_classifier", "orders": log_path, "orders_state": store.input_state(spark, log_path)}
    key = store.params_key(params)
    entry = store.latest_committed(spark, catalog, key)
    if entry is not None:
        return entry["path"]
    prep, fit = boosted_classifier(spark, tables_dir)
    path = save_model(spark, fit.model, fit.features, prep.vocabulary, models.TREE_MISSING_GAP, "boosted_classifier")
    store.commit_build(spark, catalog, key, params, path, prep.vocabulary.to_json())
    return path


def customer_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of customers with new orders in the feed, from the stored boosted classifier.

    The classifier is not fitted again as orders arrive. A code value that it
    doesn't know sets none of its indicators.
    """
    path = stored_classifier(spark, tables_dir)
    model, meta = load_model(spark, path)

    def score(rows: DataFrame) -> DataFrame:
        scored = models.positive_score(model.transform(models.fill_gap(rows, meta["gap_fill"])))
        return scored.select("customer_id", "order_time", "prediction", "score")

    vocabulary = feats.Vocabulary.from_json(meta["vocabulary"])
    # The scores belong to this model, so their stream starts anew with it.
    return feed.refreshed_scores(
        spark, read_order_log(spark, tables_dir), tables_dir, vocabulary, score, file_glob=feed.FEED_GLOB, log_version=path
    )


def model_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer scores from the boosted classifier after storing and reloading it.

    Scores of the reloaded model are checked against the in-memory model's
    scores; a mismatch raises.
    """
    prep, fit = boosted_classifier(spark, tables_dir)
    path = save_model(spark, fit.model, fit.features, prep.vocabulary, models.TREE_MISSING_GAP, "boosted_classifier")
    reloaded, meta = load_model(spark, path)
    scoring = _scoring(spark, tables_dir, prep.table, meta["gap_fill"])
    before = customer_scores(fit.model, scoring)
    after = customer_scores(reloaded, scoring)
    diff = before.alias("b").join(after.alias("a"), "customer_id", "full_outer").where(
        F.col("a.prediction").isNull()
        | F.col("b.prediction").isNull()
        | (F.col("a.prediction") != F.col("b.prediction"))
        | (F.abs(F.col("a.score") - F.col("b.score")) > 1e-12)
    )
    if diff.limit(1).count():
        raise AssertionError("reloaded model scores differ from the fitted model")
    return after


def logistic_fit(spark: SparkSession, tables_dir: str, count_failed: bool = False):
    table, vocab = feature_jobs.materialize(spark, tables_dir, count_failed=count_failed)
    features = feats.select_features(table)
    filled = models.fill_gap(table, models.DEFAULT_GAP_SENTINEL)
    folded = _scratch_table(spark, splits.stratified_folds(filled, models.LABEL), "logistic-folds")
    return table, vocab, models.fit_logistic_cv(folded, features)


def train_logistic_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated accuracy per candidate C, with the chosen one flagged."""
    _, _, fit = logistic_fit(spark, tables_dir)
    return spark.createDataFrame(fit.grid, "c_value double, mean_accuracy double, chosen boolean")


def logistic_run(spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()) -> runs.RunResult:
    table, vocab, fit = logistic_fit(spark, tables_dir, settings.count_failed_orders)
    scoring = _scoring(spark, tables_dir, table, models.DEFAULT_GAP_SENTINEL)
    run_id = new_run_id()
    predictions = runs.store_predictions(spark, run_id, customer_scores(fit.model, scoring))
    path = save_model(spark, fit.model, fit.features, vocab, models.DEFAULT_GAP_SENTINEL, f"logistic-{run_id}")
    metrics = runs.record_run(spark, run_id, predictions, "LogisticRegression", runs.unsplit(settings), model_path=path)
    return runs.RunResult(run_id, "LogisticRegression", predictions, metrics)


def logistic_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole logistic-regression run; returns the customer scores."""
    return logistic_run(spark, tables_dir).predictions


def boosted_classifier_run(spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()) -> runs.RunResult:
    prep, fit = boosted_classifier(spark, tables_dir, settings)
    scoring = _scoring(spark, tables_dir, prep.table, models.TREE_MISSING_GAP)
    run_id = new_run_id()
    predictions = runs.store_predictions(spark, run_id, customer_scores(fit.model, scoring))
    path = save_model(spark, fit.model, fit.features, prep.vocabulary, models.TREE_MISSING_GAP, f"boosted-{run_id}")
    importance = spark.createDataFrame(models.split_counts(fit.model, fit.features), "feature string, splits bigint")
    importance.coalesce(1).write.parquet(f"{path}/feature_importance")
    metrics = runs.record_run(spark, run_id, predictions, "XGBClassifier", settings, model_path=path)
    return runs.RunResult(run_id, "XGBClassifier", predictions, metrics, prep.train.count(), prep.valid.count())


def boosted_classifier_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run: balanced boosted classifier with early stopping; returns customer scores."""
    return boosted_classifier_run(spark, tables_dir).predictions


def boosted_regressor_run(spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()) -> runs.RunResult:
    prep, fit = boosted_regressor(spark, tables_dir, settings)
    scoring = _scoring(spark, tables_dir, prep.table, models.TREE_MISSING_GAP)
    hours = fit.model.transform(scoring).withColumn("predicted_hours", F.col("prediction")).drop("prediction")
    labelled = feature_jobs.label_by_horizon(feature_jobs.predicted_times(hours), feature_jobs.horizon_end(prep.table))
    run_id = new_run_id()
    predictions = runs.store_predictions(spark, run_id, labelled)
    path = save_model(spark, fit.model, fit.features, prep.vocabulary, models.TREE_MISSING_GAP, f"regressor-{run_id}")
    metrics = runs.record_run(spark, run_id, predictions, "XGBRegressor", settings, model_path=path)
    return runs.RunResult(run_id, "XGBRegressor", predictions, metrics, prep.train.count(), prep.valid.count())


def boosted_regressor_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regressor run: predicted next-order time against the horizon end; returns predictions."""
    return boosted_regressor_run(spark, tables_dir).predictions


def run_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model in both failure-counting modes and both split kinds, with their metrics."""
    grid = [
        (model_name, RunSettings(count_failed_orders=count_failed, split_data=split_data))
        for count_failed in (False, True)
        for model_name in MODEL_NAMES
        for split_data in (("chronological", "normal") if model_name.startswith("XGB") else ("chronological",))
    ]
    # Cells are independent runs made of many small Spark jobs; a few run at once.
    with ThreadPoolExecutor(max_workers=GRID_CONCURRENCY) as pool:
        results = list(pool.map(lambda cell: train_and_evaluate(spark, tables_dir, *cell), grid))
    cells = [r.metrics for r in results]
    out = cells[0]
    for c in cells[1:]:
        out = out.unionByName(c)
    return out.select("model_name", "count_failed_orders", "split_data", "accuracy", "f1_0", "f1_1", "auc")


# Figures published for the original boosted classifier (failed attempts not
# counted, chronological split, balanced classes) on its own order data.
PUBLISHED_METRICS = {
    "accuracy": 0.763,
    "f1_0": 0.844,
    "f1_1": 0.509,
    "auc": 0.745,
}


def published_metric_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published metrics of the default boosted run next to this run's metrics on the given tables.

    The published figures were measured on order data that is not available
    here, so the numbers cannot be reproduced; the table shows each metric,
    the published value, the measured value and their difference.
    """
    result = boosted_classifier_run(spark, tables_dir)
    measured = result.metrics.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.lit(value).alias("published"),
                        F.col(name).cast("double").alias("measured"),
                    )
                    for name, value in PUBLISHED_METRICS.items()
                ]
            )
        )
    )
    return measured.withColumn("difference", F.col("measured") - F.col("published"))


MODEL_NAMES = ("Baseline", "LogisticRegression", "XGBClassifier", "XGBRegressor")
GRID_CONCURRENCY = 4
DEFAULT_MODEL = "XGBClassifier"


def check_split(settings: RunSettings) -> None:
    if settings.split_data not in ("chronological", "normal", "random"):
        raise ValueError(f"unknown split {settings.split_data!r}; use 'chronological' or 'normal'")


def train_and_evaluate(
    spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL, settings: RunSettings = RunSettings()
) -> runs.RunResult:
    """Run one named model end to end: fit, score the labelled customers, evaluate, store.

    An unknown model name falls back to the default model with a warning and
    keeps all settings; an unknown split raises ``ValueError``.
    """
    if model_name not in MODEL_NAMES:
        warnings.warn(f"unknown model {model_name!r}; running {DEFAULT_MODEL}", stacklevel=2)
        model_name = DEFAULT_MODEL
    check_split(settings)
    run = {
        "Baseline": runs.baseline_run,
        "LogisticRegression": logistic_run,
        "XGBClassifier": boosted_classifier_run,
        "XGBRegressor": boosted_regressor_run,
    }[model_name]
    return run(spark, tables_dir, settings)


# Settings away from the defaults: a larger random validation part and less patience.
SHORT_RANDOM_RUN = RunSettings(
    random_seed=7, split_data="normal", validation_data_size=0.25, early_stopping_rounds=5, inf_time_to_next_order=30000
)


def configured_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs with their own settings, one under an unknown model name; settings and metrics of each."""
    requested = [("XGBRegressor", SHORT_RANDOM_RUN), ("Unknown", replace(SHORT_RANDOM_RUN, balance_classes=False))]
    rows = []
    for name, settings in requested:
        result = train_and_evaluate(spark, tables_dir, name, settings)
        rows.append(
            result.metrics.select(
                F.lit(name).alias("requested_model"),
                "model_name",
                *asdict(settings),
                F.lit(result.train_rows).cast("bigint").alias("train_rows"),
                F.lit(result.validation_rows).cast("bigint").alias("validation_rows"),
                F.col("rows").alias("scored_customers"),
                "accuracy",
                "f1_0",
                "f1_1",
                "auc",
            )
        )
    return rows[0].unionByName(rows[1])


def best_run(metrics: DataFrame) -> Row:
    """Of runs with a stored model, the metrics row with the highest AUC; a tie goes to the boosted classifier."""
    boosted_first = (F.col("model_name") == DEFAULT_MODEL).desc()
    found = metrics.where(F.col("model_path").isNotNull()).orderBy(F.col("auc").desc_nulls_last(), boosted_first, "run_id").first()
    if found is None:
        raise ValueError("no recorded run has a stored model")
    return found


def score_with_run(spark: SparkSession, run: Row, features: DataFrame) -> DataFrame:
    """Each customer's return probability by the stored model of a run, for their last row of a feature table.

    Codes that the model doesn't know set none of its indicators.
    """
    model, meta = load_model(spark, run["model_path"])
    rows = models.fill_gap(history.latest_feature_row(features), meta["gap_fill"])
    absent = {name: F.lit(0) for name in meta["features"] if name not in rows.columns}
    scored = models.positive_score(model.transform(rows.withColumns(absent) if absent else rows))
    return scored.select("customer_id", "order_time", F.lit(run["model_name"]).alias("model_name"), "prediction", "score", F.lit(run["run_id"]).alias("run_id"))


def best_run_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all customers, newest orders included, by the better of a logistic and a boosted run.

    Both runs are recorded first; the better one and its model are found in the run-metrics table.
    """
    recorded = [run(spark, tables_dir).run_id for run in (logistic_run, boosted_classifier_run)]
    best = best_run(evaluation_jobs.stored_run_metrics(spark).where(F.col("run_id").isin(recorded)))
    scores = score_with_run(spark, best, stream_jobs.incremental_feature_refresh(spark, tables_dir))
    return store.write_scratch(spark, scores, "best-run-scores").drop("run_id")
