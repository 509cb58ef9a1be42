"""Cleaning of the raw order log: date filter, copy removal, failed-attempt filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.sources.schemas import ORDER_COLUMNS

# The order log is analysed from this date on; earlier rows are stray.
DEFAULT_START_DATE = "2015-03-01"


def _date(value: str | dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def filter_start_date(orders: DataFrame, start_date: str | dt.date = DEFAULT_START_DATE) -> DataFrame:
    """Keep attempts dated on or after ``start_date``; the hour does not matter.

    A plain comparison on the date column, so Catalyst pushes it into the
    Parquet scan as a row-group filter.
    """
    return orders.where(F.col("order_date") >= _date(start_date))


def drop_duplicate_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every raw column (nulls compare equal).

    A hash aggregate on all raw columns: copies collapse in the map-side partial
    aggregate before the shuffle, so even a group of copies holding a large
    share of the log costs one row per map task.
    """
    cols = columns or [c for c in ORDER_COLUMNS if c in orders.columns]
    return orders.dropDuplicates(cols)


def exclude_failed_orders(orders: DataFrame) -> DataFrame:
    """Keep successful attempts (``is_failed = 0``) and drop the failure flag."""
    return orders.where(F.col("is_failed") == 0).drop("is_failed")


def count_early_orders(orders: DataFrame, start_date: str | dt.date = DEFAULT_START_DATE) -> DataFrame:
    """One row: attempts dated before ``start_date`` and all attempts."""
    return orders.agg(
        F.count_if(F.col("order_date") < _date(start_date)).cast("long").alias("early_rows"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def count_duplicate_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: surplus copies (group size minus one, summed) and duplicated groups."""
    cols = columns or [c for c in ORDER_COLUMNS if c in orders.columns]
    groups = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("surplus_copies"),
        F.count_if(F.col("copies") > 1).cast("long").alias("duplicated_groups"),
    )
