"""Per-customer order history: gaps between attempts, ranks and the return label.

A customer's sequence orders their attempts by order time, then by the supplied
rank with nulls last (a failed attempt follows the successes of the same hour),
then by the remaining raw columns, which makes the order total once exact copies
are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.time import hour_index, order_time
from comeback.operators.sequence import (
    DEFAULT_HOT_KEY_ROWS,
    NEXT_TIME,
    POSITION,
    PREV_TIME,
    with_sequence,
)

# A next order at most this many hours later makes the order "returning".
DEFAULT_HORIZON_HOURS = 4320

TIME_INDEX = "_hour_index"
GAP_COLUMNS = ["order_time", "time_since_last_order", "time_to_next_order", "is_returning_customer"]
TIEBREAK_COLUMNS = [
    "is_failed",
    "voucher_amount",
    "delivery_fee",
    "amount_paid",
    "restaurant_id",
    "city_id",
    "payment_id",
    "platform_id",
    "transmission_id",
]


def sequence_tiebreak(columns: list[str]) -> list[Column]:
    """Ordering of attempts that share an hour: rank (nulls last), then raw columns."""
    order = [F.col("customer_order_rank").asc_nulls_last()]
    order += [F.col(c).asc() for c in TIEBREAK_COLUMNS if c in columns]
    return order


def return_label(gap: Column, horizon_hours: int = DEFAULT_HORIZON_HOURS) -> Column:
    """1 when the next order is at most ``horizon_hours`` away, else 0 (also when there is none)."""
    return F.when(gap <= F.lit(horizon_hours), 1).otherwise(0).cast("int")


def order_gaps(
    orders: DataFrame,
    count_failed: bool,
    horizon_hours: int = DEFAULT_HORIZON_HOURS,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    hot_key_source: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Gaps in whole hours to the previous and next attempt, rank and return label.

    With ``count_failed`` every attempt is a link of the chain and the rank is
    replaced by the 1-based position in the customer's sequence. Otherwise only
    successful attempts are linked, ranks stay as read, and failed attempts are
    kept with empty gaps and label 0. Every input row is output once, or with
    ``drop_copies`` one of each set of exact copies; the input may hold only the
    first five raw columns.

    One shuffle by customer (by customer and failure flag without counting),
    no join; customers with more than ``hot_key_rows`` attempts are split by
    hour so no single task receives them whole.
    """
    columns = orders.columns
    keys = ["customer_id"] if count_failed else ["customer_id", "is_failed"]
    seq = with_sequence(
        orders.withColumn(TIME_INDEX, hour_index("order_date", "order_hour")),
        keys=keys,
        time_col=TIME_INDEX,
        # Date and hour make up the time index; with one of them only exact copies stay tied.
        tiebreak=[*sequence_tiebreak(columns), F.col("order_date").asc()],
        hot_key_rows=hot_key_rows,
        hot_key_source=hot_key_source,
        drop_copies=drop_copies,
    )
    since = F.col(TIME_INDEX) - F.col(PREV_TIME)
    until = F.col(NEXT_TIME) - F.col(TIME_INDEX)
    if count_failed:
        rank = F.col(POSITION).cast("int")
    else:
        successful = F.col("is_failed") == 0
        rank = F.col("customer_order_rank")
        since = F.when(successful, since)
        until = F.when(successful, until)
    out = [rank.alias("customer_order_rank") if c == "customer_order_rank" else F.col(c) for c in columns]
    return seq.select(
        *out,
        order_time("order_date", "order_hour").alias("order_time"),
        since.cast("long").alias("time_since_last_order"),
        until.cast("long").alias("time_to_next_order"),
        return_label(until, horizon_hours).alias("is_returning_customer"),
    )


def _last_in_sequence(df: DataFrame, ordering: list[Column]) -> DataFrame:
    """The row of each customer that is greatest by ``ordering``.

    ``max_by`` is an ordinary aggregate, so the pick is combined map-side and a
    customer with many rows costs one row per map task, not one hot partition.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy("customer_id").agg(F.max_by(payload, F.struct(*ordering)).alias("_row"))
    return picked.select("_row.*")


def latest_order(gaps: DataFrame) -> DataFrame:
    """Each customer's last attempt in a gaps table computed with failed attempts counted.

    With counting on, the rank is the sequence position, so the last row has the
    highest rank; its next gap is null and its label 0.
    """
    return _last_in_sequence(gaps, [F.col("customer_order_rank")])


def latest_feature_row(features: DataFrame) -> DataFrame:
    """Each customer's feature row last in sequence: latest time, then highest rank.

    Two kept rows can share time and rank (copies that differ only in a column
    the feature table drops); the later one in the sequence is the one whose
    next gap is empty, as it ends the chain.
    """
    ordering = [
        F.col("order_time"),
        F.col("customer_order_rank"),
        F.col("time_to_next_order").isNull(),
    ]
    return _last_in_sequence(features, ordering)


def customer_history(orders: DataFrame, customer_id: str | None) -> DataFrame:
    """One customer's rows (the id matches exactly); none for a null id."""
    return orders.where(F.col("customer_id") == F.lit(customer_id))


def busiest_customer(orders: DataFrame) -> DataFrame:
    """One row: the customer_id with most rows (ties: the smallest id)."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("customer_id").asc()).limit(1).select("customer_id")


def customer_failure_audit(orders: DataFrame) -> DataFrame:
    """Customers with more than one attempt and more than one failure, with both counts."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_failed") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("failures"),
    )
    return per_customer.where((F.col("orders") > 1) & (F.col("failures") > 1))


def rank_consistency_audit(kept: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Attempts whose supplied rank differs from the count of successes so far.

    Successful attempts expect their 1-based position among the customer's
    successful attempts in sequence order; failed attempts expect a null rank.
    """
    seq = with_sequence(
        kept.withColumn(TIME_INDEX, hour_index("order_date", "order_hour")),
        keys=["customer_id", "is_failed"],
        time_col=TIME_INDEX,
        tiebreak=sequence_tiebreak(kept.columns),
        hot_key_rows=hot_key_rows,
    )
    expected = F.when(F.col("is_failed") == 0, F.col(POSITION).cast("int"))
    checked = seq.select(
        "customer_id",
        order_time("order_date", "order_hour").alias("order_time"),
        "is_failed",
        "customer_order_rank",
        expected.alias("expected_rank"),
    )
    return checked.where(~F.col("customer_order_rank").eqNullSafe(F.col("expected_rank")))
