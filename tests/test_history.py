"""Order gaps, ranks and labels on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comeback.operators import history
from comeback.sources.readers import read_order_log
from tests.compare import data_dir, normalised

FIVE = "customer_id string, order_date date, order_hour int, customer_order_rank int, is_failed int"


def _five(spark, rows):
    return spark.createDataFrame([(c, dt.date.fromisoformat(d), h, r, f) for c, d, h, r, f in rows], FIVE)


SIX_ROWS = [
    ("a", "2016-09-01", 14, None, 1),
    ("a", "2016-09-02", 20, 1, 0),
    ("a", "2016-09-04", 14, 2, 0),
    ("a", "2016-09-05", 11, None, 1),
    ("a", "2016-09-14", 15, 3, 0),
    ("a", "2016-10-31", 19, 4, 0),
]


def _by_time(df):
    rows = df.orderBy("order_time", F.col("is_failed").desc()).collect()
    return [(r["customer_order_rank"], r["time_since_last_order"], r["time_to_next_order"], r["is_returning_customer"]) for r in rows]


def test_six_rows_counting_failed(spark):
    got = _by_time(history.order_gaps(_five(spark, SIX_ROWS), count_failed=True))
    assert got == [(1, None, 30, 1), (2, 30, 42, 1), (3, 42, 21, 1), (4, 21, 220, 1), (5, 220, 1132, 1), (6, 1132, None, 0)]


def test_six_rows_successful_only(spark):
    got = _by_time(history.order_gaps(_five(spark, SIX_ROWS), count_failed=False))
    assert got == [
        (None, None, None, 0),
        (1, None, 42, 1),
        (2, 42, 241, 1),
        (None, None, None, 0),
        (3, 241, 1132, 1),
        (4, 1132, None, 0),
    ]


EDGE = [
    ("b", "2016-01-01", 0, 1, 0),
    ("b", "2016-06-29", 0, 2, 0),
    ("b", "2016-12-26", 1, 3, 0),
    ("c", "2016-03-31", 12, None, 1),
    ("c", "2016-03-31", 12, 2, 0),
    ("c", "2016-03-31", 12, 1, 0),
    ("d", "2016-05-01", 9, None, 1),
    ("e", "2016-02-29", 23, 1, 0),
]


def _keyed(df):
    return {
        (r["customer_id"], r["order_date"].isoformat(), r["is_failed"], r["_orig_rank"]): (
            r["customer_order_rank"],
            r["time_since_last_order"],
            r["time_to_next_order"],
            r["is_returning_customer"],
        )
        for r in df.collect()
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_cases_counting_failed(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        base = _five(spark, EDGE).withColumn("_orig_rank", F.col("customer_order_rank"))
        got = _keyed(history.order_gaps(base, count_failed=True))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[("b", "2016-01-01", 0, 1)] == (1, None, 4320, 1)
    assert got[("b", "2016-06-29", 0, 2)] == (2, 4320, 4321, 0)
    assert got[("b", "2016-12-26", 0, 3)] == (3, 4321, None, 0)
    assert got[("c", "2016-03-31", 1, None)] == (3, 0, None, 0)
    assert got[("c", "2016-03-31", 0, 2)] == (2, 0, 0, 1)
    assert got[("c", "2016-03-31", 0, 1)] == (1, None, 0, 1)
    assert got[("d", "2016-05-01", 1, None)] == (1, None, None, 0)
    assert got[("e", "2016-02-29", 0, 1)] == (1, None, None, 0)


def test_edge_cases_successful_only(spark):
    base = _five(spark, EDGE).withColumn("_orig_rank", F.col("customer_order_rank"))
    got = _keyed(history.order_gaps(base, count_failed=False))
    assert got[("b", "2016-06-29", 0, 2)] == (2, 4320, 4321, 0)
    assert got[("c", "2016-03-31", 1, None)] == (None, None, None, 0)
    assert got[("c", "2016-03-31", 0, 2)] == (2, 0, None, 0)
    assert got[("c", "2016-03-31", 0, 1)] == (1, None, 0, 1)
    assert got[("d", "2016-05-01", 1, None)] == (None, None, None, 0)


@pytest.mark.parametrize("count_failed", [True, False])
@pytest.mark.parametrize("threshold", [3, 40, 10**9])
def test_hot_key_split_gives_same_rows(spark, data_root, count_failed, threshold):
    """Splitting busy customers by hour changes where work runs, not the result.

    A low threshold makes many customers hot (broadcast join path), a middle
    one a few (literal filter path), a huge one none (plain window).
    """
    log = read_order_log(spark, data_dir("odd"))
    plain = history.order_gaps(log, count_failed=count_failed, hot_key_rows=None).collect()
    split = history.order_gaps(log, count_failed=count_failed, hot_key_rows=threshold).collect()
    assert normalised(plain) == normalised(split)


def test_independent_of_input_order(spark, data_root):
    log = read_order_log(spark, data_dir("sf0.001"))
    a = history.order_gaps(log, count_failed=True).collect()
    b = history.order_gaps(log.repartition(5).orderBy(F.rand(7)), count_failed=True).collect()
    assert normalised(a) == normalised(b)


def test_next_gap_equals_following_previous_gap(spark, data_root):
    gaps = history.order_gaps(read_order_log(spark, data_dir("sf0.001")), count_failed=True)
    nxt = gaps.select("customer_id", "customer_order_rank", "time_to_next_order")
    prev = gaps.select(
        "customer_id", (F.col("customer_order_rank") - 1).alias("customer_order_rank"), "time_since_last_order"
    )
    bad = nxt.join(prev, ["customer_id", "customer_order_rank"]).where(
        ~F.col("time_to_next_order").eqNullSafe(F.col("time_since_last_order"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("count_failed", [True, False])
@pytest.mark.parametrize("threshold", [None, 3, 1000])
def test_copies_count_once_whether_customers_are_busy_or_not(spark, count_failed, threshold):
    # Made-up orders: customers of different sizes, some orders up to three times, a null id and null amounts.
    orders = spark.range(90).select(
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("c"), (F.col("id") % 10 % 4).cast("string"))).alias("customer_id"),
        F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") % 30).cast("int")).alias("order_date"),
        (F.col("id") % 5).cast("int").alias("order_hour"),
        F.lit(None).cast("int").alias("customer_order_rank"),
        (F.col("id") % 3 % 2).cast("int").alias("is_failed"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 6 / 2).alias("amount_paid"),
    )
    expected = history.order_gaps(orders.distinct(), count_failed=count_failed, hot_key_rows=None).collect()
    found = history.order_gaps(orders, count_failed=count_failed, hot_key_rows=threshold, drop_copies=True).collect()
    assert len(expected) < 90 and sorted(map(str, found)) == sorted(map(str, expected))
