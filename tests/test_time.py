"""Zone-free time helpers: rounding to midnight, fractional hours, whole-hour gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comeback.functions import time as t


def _ts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_round_to_midnight_half_to_even(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2016-08-27 is day 17040 since 1970-01-01 (even), 2016-08-28 is day 17041 (odd).
        values = [
            dt.datetime(2016, 8, 27, 12),
            dt.datetime(2016, 8, 28, 12),
            dt.datetime(2016, 8, 28, 11, 59, 59),
            dt.datetime(2016, 8, 28, 12, 0, 1),
        ]
        got = [r[0] for r in _ts(spark, values).select(t.round_to_midnight("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        dt.datetime(2016, 8, 27),
        dt.datetime(2016, 8, 29),
        dt.datetime(2016, 8, 28),
        dt.datetime(2016, 8, 29),
    ]


def test_add_hours_is_exact_to_the_microsecond(spark):
    df = _ts(spark, [dt.datetime(2017, 2, 27, 23)])
    out = df.select(
        t.add_hours("ts", F.lit(0.75 * 1132 + 0.5)).alias("a"), t.add_hours("ts", F.lit(1e-6 / 3600 * 7)).alias("b")
    ).first()
    assert out["a"] == dt.datetime(2017, 2, 27, 23) + dt.timedelta(hours=849.5)
    assert out["b"] == dt.datetime(2017, 2, 27, 23, 0, 0, 7)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_whole_hours_across_daylight_saving(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2016-03-13", 0, "2016-03-13", 3), ("2016-10-30", 1, "2016-10-30", 4)], "d1 string, h1 int, d2 string, h2 int")
        a = t.order_time(F.col("d1").cast("date"), F.col("h1"))
        b = t.order_time(F.col("d2").cast("date"), F.col("h2"))
        idx = t.hour_index(F.col("d2").cast("date"), F.col("h2")) - t.hour_index(F.col("d1").cast("date"), F.col("h1"))
        rows = df.select(t.hours_between(a, b).alias("h"), idx.alias("i")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r["h"], r["i"]) for r in rows] == [(3, 3), (3, 3)]


def test_cyclic_mode_is_checked(spark):
    with pytest.raises(ValueError):
        t.cyclic_encoding(F.lit(1), 24, mode="tan")
