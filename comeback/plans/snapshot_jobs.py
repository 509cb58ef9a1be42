"""Train on customers as they stood on a past day, whose returns are all known since.

The order-level label says "no return" for any order near the end of the log,
whether or not the customer came back later. Here each customer is described by
the orders before a snapshot day only, and labelled by the 180 days from that
day on, which the log still covers completely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.time import hours_between, ntz_literal
from comeback.operators import features as feats
from comeback.operators import models, splits
from comeback.plans import feature_jobs, model_jobs, runs
from comeback.session import new_run_id
from comeback.sources import store
from comeback.sources.readers import read_customer_labels

SCORING_DAY = dt.datetime(2017, 3, 1)
WINDOW_DAYS = 180
RECENT_DAYS = (30, 90, 180, 365)
# Stands for a gap that a customer doesn't have, below every real one.
NO_GAP = -1.0


def describe_customers(orders: DataFrame, day: dt.datetime) -> DataFrame:
    """One row per customer of a feature table, described by the orders before ``day``.

    ``returned`` tells whether the customer ordered in the 180 days from
    ``day`` on; a customer without an earlier order has ``orders`` 0. All
    columns are plain aggregates, so a busy customer is combined map-side.
    """
    time, start = F.col("order_time"), ntz_literal(day)
    before = time < start

    def past(value: Column) -> Column:
        return F.when(before, value)

    gap = F.col("time_since_last_order")
    latest = F.max_by(past(gap), past(F.struct("order_time", "customer_order_rank", gap)))
    recent = [
        F.count_if(before & (time >= ntz_literal(day - dt.timedelta(days=days)))).cast("double").alias(f"orders_{days}_days")
        for days in RECENT_DAYS
    ]
    window_end = ntz_literal(day + dt.timedelta(days=WINDOW_DAYS))
    described = orders.groupBy("customer_id").agg(
        F.max(F.when((time >= start) & (time < window_end), 1).otherwise(0)).alias("returned"),
        F.count_if(before).cast("double").alias("orders"),
        F.max(past(F.col("customer_order_rank"))).cast("double").alias("last_rank"),
        hours_between(F.max(past(time)), start).cast("double").alias("hours_since_last"),
        hours_between(F.min(past(time)), start).cast("double").alias("hours_since_first"),
        latest.cast("double").alias("last_gap"),
        F.avg(past(gap)).alias("mean_gap"),
        F.avg(past(F.col("amount_paid"))).alias("mean_amount_paid"),
        F.avg(past(F.col("voucher_amount"))).alias("mean_voucher_amount"),
        F.avg(past(F.col("delivery_fee"))).alias("mean_delivery_fee"),
        *recent,
    )
    return described.fillna(NO_GAP)


def snapshot_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the snapshot 180 days before the scoring day, then score the labelled customers.

    Stores the training examples with their snapshot day, the fitted model, the
    customer scores and their evaluation.
    """
    settings = runs.RunSettings(split_data="normal", early_stopping_rounds=5, balance_classes=False)
    run_id = new_run_id()
    orders, _ = feature_jobs.materialize(spark, tables_dir, count_failed=False)

    training_day = SCORING_DAY - dt.timedelta(days=WINDOW_DAYS)
    known = describe_customers(orders, training_day).where("orders > 0").withColumnRenamed("returned", models.LABEL)
    features = [c for c in known.columns if c not in ("customer_id", models.LABEL)]
    split = splits.split_stratified(known, models.LABEL, settings.validation_data_size, settings.random_seed)
    path = f"{store.store_folder(spark, 'training_examples')}/run_id={run_id}"
    split.withColumn("snapshot_date", F.lit(training_day.date())).write.mode("errorifexists").parquet(path)
    examples = spark.read.parquet(path)
    fit = models.fit_boosted(
        examples.where(~F.col(splits.SPLIT_COL)),
        examples.where(splits.SPLIT_COL),
        features,
        seed=settings.random_seed,
        patience=settings.early_stopping_rounds,
    )
    path = model_jobs.save_model(spark, fit.model, features, feats.Vocabulary(), NO_GAP, f"snapshot-{run_id}")

    scoring = read_customer_labels(spark, tables_dir).join(describe_customers(orders, SCORING_DAY).drop("returned"), "customer_id")
    predictions = runs.store_predictions(spark, run_id, model_jobs.customer_scores(fit.model, scoring))
    runs.record_run(spark, run_id, predictions, "SnapshotClassifier", settings, model_path=path)
    return predictions.select("customer_id", models.LABEL, "prediction", "score")
