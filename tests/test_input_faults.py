"""Inputs that are legal but awkward: nulls in keys, folders of files, replaced files, odd ids. All rows are made up."""

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from comeback.operators import features, history
from comeback.operators.evaluation import approx_roc_auc, roc_auc
from comeback.operators.profiling import approx_distinct_counts
from comeback.plans import feature_jobs
from comeback.sources import store
from comeback.sources.schemas import ORDER_LOG_SCHEMA


def order(customer, hour, rank=1, failed=0, **more):
    row = dict(customer_id=customer, order_date=np.datetime64("2016-05-01").item(), order_hour=hour, customer_order_rank=rank, is_failed=failed,
               voucher_amount=0.0, delivery_fee=1.0, amount_paid=9.0, restaurant_id=1, city_id=1, payment_id=1, platform_id=1, transmission_id=1)
    return tuple((row | more)[c] for c in ORDER_LOG_SCHEMA.names)


def test_null_keys_hours_and_flags_survive_every_hot_limit(spark):
    rows = [order(c, h, r, f) for c in ("a", "b", None) for h, r, f in ((1, 1, 0), (1, 2, 0), (None, 3, 0), (5, None, 1), (6, None, None))]
    orders = spark.createDataFrame(rows, ORDER_LOG_SCHEMA)
    for count_failed in (True, False):
        plain = sorted(map(str, history.order_gaps(orders, count_failed=count_failed, hot_key_rows=None).collect()))
        assert len(plain) == len(rows)
        for limit in (1, 3, 100):
            assert sorted(map(str, history.order_gaps(orders, count_failed=count_failed, hot_key_rows=limit).collect())) == plain


def test_many_code_values_build(spark):
    orders = spark.createDataFrame([order("c%d" % i, 3, payment_id=i) for i in range(1500)], ORDER_LOG_SCHEMA)
    assert len(features.fit_vocabulary(orders).values["payment_id"]) == 1500


def test_replaced_log_gives_new_features(spark, tmp_path):
    path = str(tmp_path / "order_log.parquet")
    for size in (3, 5):
        spark.createDataFrame([order("c%d" % i, 3) for i in range(size)], ORDER_LOG_SCHEMA).write.mode("overwrite").parquet(path)
        assert feature_jobs.materialize_features(spark, str(tmp_path)).count() == size
        assert feature_jobs.materialize_features(spark, str(tmp_path)).count() == size


def test_run_ids_stay_strings(spark, tmp_path):
    rows = spark.createDataFrame([("007", 1), ("0012", 2)], "run_id string, value int")
    store.replace_partitions(rows, str(tmp_path / "runs"))
    assert sorted(map(tuple, store.read_partitioned(spark, str(tmp_path / "runs"), ["run_id", "value"]).collect())) == [("0012", 2), ("007", 1)]


def test_small_cardinalities_are_exact(spark):
    values = spark.range(9000).select(*[(F.xxhash64(F.col("id") % 90, F.lit(k))).alias(f"v{k}") for k in range(40)])
    assert {r.distinct_values for r in approx_distinct_counts(values, values.columns).collect()} == {90}


def test_approximate_auc_with_crowded_scores(spark):
    rng = np.random.default_rng(1)
    rows = []
    for run, scale in (("tiny", 1e-4), ("plain", 1.0)):
        truth = rng.random(6000) < 0.1
        score = scale * np.clip(rng.normal(0.4 + 0.2 * truth, 0.15), 0, 1)
        rows += zip([run] * 6000, ["c"] * 6000, truth.astype(int).tolist(), [0] * 6000, score.tolist())
    rows += [("ties", "c", i % 2, 0, 0.5) for i in range(900)] + [("ties", "c", 1, 0, 0.9)]
    predictions = spark.createDataFrame(rows, "run_id string, customer_id string, is_returning_customer int, prediction int, score double")
    exact = {r.run_id: r.auc for r in roc_auc(predictions).collect()}
    assert all(abs(r.auc - exact[r.run_id]) < 0.005 for r in approx_roc_auc(predictions).collect())
