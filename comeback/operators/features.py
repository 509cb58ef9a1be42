"""The order-level feature table and the customer-level scoring set.

Feature engineering runs, in this order: keep attempts from the start date,
remove exact copies, compute gaps, ranks and labels, add calendar and cyclic
parts, drop the raw columns the models do not use, add one indicator column per
observed code value, and (unless failed attempts count) drop failed attempts.
The code vocabulary is taken before failed attempts are dropped, so a code seen
only on failed attempts still gets a column, which is then all zeros.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.time import calendar_columns, cyclic_columns
from comeback.operators.cleaning import DEFAULT_START_DATE, filter_start_date
from comeback.operators.history import DEFAULT_HORIZON_HOURS, latest_feature_row, order_gaps
from comeback.operators.sequence import DEFAULT_HOT_KEY_ROWS
from comeback.sources.schemas import ORDER_COLUMNS

CODE_COLUMNS = ["payment_id", "platform_id", "transmission_id"]
KEY_COLUMNS = ["customer_id", "order_time"]
TARGET_COLUMNS = ["time_to_next_order", "is_returning_customer"]
CYCLIC_COLUMNS = [
    "hour_sin",
    "hour_cos",
    "day_of_month_sin",
    "day_of_month_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "month_sin",
    "month_cos",
]


@dataclass(frozen=True)
class Vocabulary:
    """Observed values of each code column, ascending; one indicator column per value."""

    values: dict[str, list[int]] = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        return [f"{c}_{v}" for c in CODE_COLUMNS for v in self.values.get(c, [])]

    def to_json(self) -> dict[str, list[int]]:
        return {c: list(v) for c, v in self.values.items()}

    @staticmethod
    def from_json(data: dict[str, list[int]]) -> "Vocabulary":
        return Vocabulary({c: sorted(int(x) for x in data.get(c, [])) for c in CODE_COLUMNS})

    def union(self, other: "Vocabulary") -> "Vocabulary":
        return Vocabulary(
            {c: sorted(set(self.values.get(c, [])) | set(other.values.get(c, []))) for c in CODE_COLUMNS}
        )


def code_value_counts(kept: DataFrame) -> DataFrame:
    """Per code column and non-null value: kept rows and whether all of them failed.

    The three columns are unpivoted and aggregated in one pass; the result has
    one row per observed code value.
    """
    long = kept.select(
        "is_failed",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).cast("int").alias("code_value")) for c in CODE_COLUMNS])
        ).alias("code"),
    ).select("code.code_column", "code.code_value", "is_failed")
    return (
        long.where(F.col("code_value").isNotNull())
        .groupBy("code_column", "code_value")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.min(F.col("is_failed") == 1).alias("failed_only"),
        )
    )


def fit_vocabulary(kept: DataFrame) -> Vocabulary:
    """Collect the code vocabulary: one entry for each indicator column the feature table gets."""
    rows = code_value_counts(kept).select("code_column", "code_value").collect()
    values: dict[str, list[int]] = {c: [] for c in CODE_COLUMNS}
    for r in rows:
        values[r["code_column"]].append(int(r["code_value"]))
    return Vocabulary({c: sorted(v) for c, v in values.items()})


def indicator_columns(vocabulary: Vocabulary) -> list:
    """``<code>_<value>`` = 1 where the code equals the value, else 0 (null gives 0)."""
    return [
        F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{c}_{v}")
        for c in CODE_COLUMNS
        for v in vocabulary.values.get(c, [])
    ]


def feature_projection(gaps: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Gaps table to feature table: calendar and cyclic parts, indicators, raw columns dropped.

    The failure flag stays; the mode that links successful attempts only drops
    it together with the failed rows afterwards.
    """
    cal = calendar_columns(F.col("order_date"))
    cyc = cyclic_columns(F.col("order_hour"), cal["day_of_month"], cal["day_of_week"], cal["month"])
    fixed = [
        "customer_id",
        "order_time",
        "customer_order_rank",
        "is_failed",
        "voucher_amount",
        "delivery_fee",
        "amount_paid",
        "time_since_last_order",
        "time_to_next_order",
        "is_returning_customer",
    ]
    return gaps.select(
        *fixed,
        cal["year"].alias("year"),
        *[cyc[name].alias(name) for name in CYCLIC_COLUMNS],
        *indicator_columns(vocabulary),
    )


def engineer_features(
    orders: DataFrame,
    count_failed: bool,
    start_date: str | dt.date = DEFAULT_START_DATE,
    horizon_hours: int = DEFAULT_HORIZON_HOURS,
    vocabulary: Vocabulary | None = None,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> tuple[DataFrame, Vocabulary]:
    """Build the order-level feature table and return it with its code vocabulary.

    Removing exact copies never removes a distinct code value, so the
    vocabulary is fitted on the date-filtered rows directly. The copies are
    dropped where the gaps are computed, which takes no shuffle of its own.
    """
    dated = filter_start_date(orders, start_date)
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(dated)
    raw = dated.select(*[c for c in ORDER_COLUMNS if c in dated.columns])
    gaps = order_gaps(raw, count_failed=count_failed, horizon_hours=horizon_hours, hot_key_rows=hot_key_rows, drop_copies=True)
    table = feature_projection(gaps, vocab)
    if not count_failed:
        table = table.where(F.col("is_failed") == 0).drop("is_failed")
    return table, vocab


def select_features(features: DataFrame) -> list[str]:
    """Model features: every column but the two keys and the two targets, in table order."""
    excluded = set(KEY_COLUMNS) | set(TARGET_COLUMNS)
    return [c for c in features.columns if c not in excluded]


def scoring_set(labels: DataFrame, features: DataFrame, feature_columns: list[str] | None = None) -> DataFrame:
    """One row per labelled customer with history: customer label plus latest feature row.

    The latest row is picked with a map-side-combined aggregate; the inner join
    on customer_id then drops labelled customers without history and feature
    rows without a label. The order-level label is never carried over.
    Both sides grow with the number of customers, so no side is broadcast.
    """
    cols = feature_columns or select_features(features)
    latest = latest_feature_row(features).select("customer_id", "order_time", *cols)
    ordered = [c for c in cols if c != "is_failed"] + (["is_failed"] if "is_failed" in cols else [])
    return labels.select("customer_id", "is_returning_customer").join(latest, "customer_id", "inner").select(
        "customer_id", "is_returning_customer", "order_time", *ordered
    )
