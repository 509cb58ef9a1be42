"""Splits have exact sizes, are disjoint and complete, and do not depend on partitioning."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comeback.operators import splits


def _table(spark, n, labels=None):
    base = dt.datetime(2016, 1, 1)
    rows = [
        (f"c{i % 7}", base + dt.timedelta(hours=i // 3), i, (labels[i] if labels else i % 2)) for i in range(n)
    ]
    return spark.createDataFrame(rows, "customer_id string, order_time timestamp_ntz, customer_order_rank int, is_returning_customer int")


def test_chronological_half_to_even(spark):
    for n, train in [(5, 2), (7, 4)]:
        out = splits.split_chronological(_table(spark, n), fraction=0.5)
        assert out.where(~F.col("is_validation")).count() == train
        assert out.count() == n


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_chronological_training_precedes_validation(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = splits.split_chronological(_table(spark, 200), fraction=0.2).cache()
        out.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    latest_train = out.where(~F.col("is_validation")).agg(F.max("order_time")).first()[0]
    earliest_valid = out.where(F.col("is_validation")).agg(F.min("order_time")).first()[0]
    assert latest_train <= earliest_valid
    assert out.where(F.col("is_validation")).count() == 200 - round(200 * 0.8)


def test_random_exact_size_and_stable_under_repartition(spark):
    table = _table(spark, 1003)
    a = splits.split_random(table, 0.2, 42)
    b = splits.split_random(table.repartition(7), 0.2, 42)
    assert a.where("is_validation").count() == math.ceil(1003 * 0.2)
    assert a.count() == 1003
    key = ["customer_id", "order_time", "customer_order_rank"]
    va = {tuple(r) for r in a.where("is_validation").select(*key).collect()}
    vb = {tuple(r) for r in b.where("is_validation").select(*key).collect()}
    assert va == vb


def test_stratified_quotas_largest_remainder():
    assert splits.stratified_quotas({0: 7, 1: 5}, 0.5) == {0: 4, 1: 2}
    q = splits.stratified_quotas({0: 777, 1: 226}, 0.2)
    assert sum(q.values()) == math.ceil(1003 * 0.2)


def test_stratified_keeps_class_shares(spark):
    labels = [1 if i % 4 == 0 else 0 for i in range(1003)]
    out = splits.split_stratified(_table(spark, 1003, labels), "is_returning_customer", 0.2, 42)
    counts = {r[0]: r[1] for r in out.where("is_validation").groupBy("is_returning_customer").count().collect()}
    assert counts == splits.stratified_quotas({0: labels.count(0), 1: labels.count(1)}, 0.2)


def test_folds_keep_class_shares(spark):
    labels = [1 if i % 3 == 0 else 0 for i in range(101)]
    folded = splits.stratified_folds(_table(spark, 101, labels), "is_returning_customer", 5, 42)
    per = folded.groupBy("is_returning_customer", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in per if r["is_returning_customer"] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
