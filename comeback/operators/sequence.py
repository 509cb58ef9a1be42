"""Positions and neighbours of rows in per-key time sequences, safe under key skew.

A customer's orders form a sequence ordered by time and then by tie-breaking
columns. The straightforward plan is one window partitioned by customer, but a
single key (a shared guest account, say) can hold a large share of all rows and
would land in one task. This module splits the work:

* keys with fewer than ``hot_key_rows`` rows go through the plain window;
* rows of hot keys are windowed per (key, time bucket), and a small per-bucket
  summary, bounded by the number of distinct time buckets of each hot key,
  supplies the running offset and the neighbouring bucket times.

Both paths give identical results; the split only changes where the work runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.time import ntz_literal

# Keys with at least this many rows are split by time bucket. Ten million rows
# of a narrow order row sort comfortably inside one task.
DEFAULT_HOT_KEY_ROWS = 10_000_000

# Up to this many hot keys are split off with a literal filter instead of a join.
MAX_LITERAL_KEYS = 64

# Rows are first counted per hash of their key, in so many groups.
KEY_GROUPS = 1 << 16

POSITION = "_seq_position"
PREV_TIME = "_seq_prev_time"
NEXT_TIME = "_seq_next_time"


def _order_exprs(time_col: str, tiebreak: list[Column]) -> list[Column]:
    return [F.col(time_col).asc()] + tiebreak


def hot_keys(df: DataFrame, keys: list[str], hot_key_rows: int) -> DataFrame:
    """Keys holding at least ``hot_key_rows`` rows.

    Rows are counted per group of keys first; only the keys of groups that reach
    the limit are then counted by themselves, so without busy keys hardly
    anything is shuffled. At most ``rows / hot_key_rows`` keys qualify, which
    bounds the size of this table and makes it safe to broadcast.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    sizes = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    full = [row["_group"] for row in sizes.where(F.col("_rows") >= hot_key_rows).limit(MAX_LITERAL_KEYS + 1).collect()]
    if len(full) <= MAX_LITERAL_KEYS:
        df = df.where(group.isin(full))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    return counts.where(F.col("_key_rows") >= hot_key_rows).select(*keys, F.lit(True).alias("_hot"))


def _plain_sequence(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_order_exprs(time_col, tiebreak))
    return (
        df.withColumn(POSITION, F.row_number().over(w).cast("long"))
        .withColumn(PREV_TIME, F.lag(time_col).over(w))
        .withColumn(NEXT_TIME, F.lead(time_col).over(w))
    )


def _without_copies(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[Column]) -> DataFrame:
    """One of each set of rows that are equal in all columns.

    The sequence's own order puts copies side by side, so they are found in the
    shuffle and sort that the sequence needs anyway.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    before = F.lag(row).over(Window.partitionBy(*keys).orderBy(*_order_exprs(time_col, tiebreak)))
    return df.withColumn("_row_before", before).where(~F.col("_row_before").eqNullSafe(row)).drop("_row_before")


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on columns of equal names, null matching null; the left side's columns stay."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    return left.join(renamed, [left[c].eqNullSafe(renamed[f"_right_{c}"]) for c in on], how).drop(*[f"_right_{c}" for c in on])


def _bucketed_sequence(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[Column]) -> DataFrame:
    """Sequence of hot keys computed per (key, time) bucket plus a bucket summary."""
    in_bucket = Window.partitionBy(*keys, time_col).orderBy(*tiebreak)
    local = df.withColumn("_bucket_pos", F.row_number().over(in_bucket).cast("long"))

    buckets = df.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    across = Window.partitionBy(*keys).orderBy(time_col)
    before = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        buckets.withColumn("_rows_before", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).cast("long"))
        .withColumn("_bucket_prev", F.lag(time_col).over(across))
        .withColumn("_bucket_next", F.lead(time_col).over(across))
    )
    joined = _join_null_safe(local, summary, [*keys, time_col], "inner")
    t = F.col(time_col)
    return (
        joined.withColumn(POSITION, F.col("_rows_before") + F.col("_bucket_pos"))
        .withColumn(PREV_TIME, F.when(F.col("_bucket_pos") == 1, F.col("_bucket_prev")).otherwise(t))
        .withColumn(NEXT_TIME, F.when(F.col("_bucket_pos") == F.col("_bucket_rows"), F.col("_bucket_next")).otherwise(t))
        .drop("_bucket_pos", "_bucket_rows", "_rows_before", "_bucket_prev", "_bucket_next")
    )


def with_sequence(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tiebreak: list[Column],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    hot_key_source: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the 1-based position and the previous and next row's time in each key's sequence.

    ``time_col`` must be a sortable column (here whole hours since the epoch);
    ``tiebreak`` orders rows that share a time. Null keys form a key of their
    own, and null times come first. Adds the columns ``_seq_position``, ``_seq_prev_time`` and ``_seq_next_time``.
    ``hot_key_rows=None`` always uses the plain per-key window.
    ``hot_key_source`` may name a cheaper relation with at least the rows of
    ``df`` per key (for example the rows before copies were removed) on which
    to count keys; it only decides which path a key takes.
    With ``drop_copies``, rows equal in all columns count once; ``tiebreak``
    must then leave only such rows tied.

    The hot keys are counted first (one small job over the key columns). With
    none, the plan is the plain window alone; with a few, they are split off by
    a literal filter; with many (at most rows / ``hot_key_rows``), by a
    broadcast join.
    """

    def plain(rows: DataFrame) -> DataFrame:
        kept = _without_copies(rows, keys, time_col, tiebreak) if drop_copies else rows
        return _plain_sequence(kept, keys, time_col, tiebreak)

    if hot_key_rows is None:
        return plain(df)
    source = df if hot_key_source is None else hot_key_source
    hot = hot_keys(source, keys, hot_key_rows)
    found = hot.select(*keys).limit(MAX_LITERAL_KEYS + 1).collect()
    if not found:
        return plain(df)
    if len(found) <= MAX_LITERAL_KEYS:
        is_hot = None
        for row in found:
            match = None
            for k in keys:
                eq = F.col(k).eqNullSafe(ntz_literal(row[k]))
                match = eq if match is None else (match & eq)
            is_hot = match if is_hot is None else (is_hot | match)
        cold = df.where(~is_hot)
        hot_rows = df.where(is_hot)
    else:
        flagged = _join_null_safe(df, F.broadcast(hot), keys, "left")
        cold = flagged.where(F.col("_hot").isNull()).drop("_hot")
        hot_rows = flagged.where(F.col("_hot").isNotNull()).drop("_hot")
    # Copies of a busy key's rows collapse before the shuffle, however many there are.
    busy = hot_rows.dropDuplicates() if drop_copies else hot_rows
    return plain(cold).unionByName(_bucketed_sequence(busy, keys, time_col, tiebreak))
