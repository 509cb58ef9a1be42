"""Training and validation splits with exact sizes under any partitioning.

Each split returns the input rows with a boolean ``is_validation`` column.
Exact cuts never put the whole table in one task: rows are counted per ordered
bucket (an hour, or a range of a seeded hash), running totals are taken over
that small bucket table, and rows are ranked only inside the one boundary bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.time import ntz_literal
from comeback.operators.ranges import running_totals

SPLIT_COL = "is_validation"
# Hash buckets for random splits: the boundary bucket holds about n / 65536 rows.
HASH_BUCKET_BITS = 16


def train_size(n: int, fraction: float) -> int:
    """round(n * (1 - fraction)), halves to even."""
    return int(round(n * (1 - fraction)))


def validation_size(n: int, fraction: float) -> int:
    """ceil(n * fraction), guarded against float noise such as 0.2 * 5 = 1.0000000000000002."""
    x = n * fraction
    return int(math.ceil(round(x, 9)))


def _first_reaching(totals: DataFrame, order_col: str, need: int) -> tuple[object, int] | None:
    """The first value of ``order_col`` whose running count reaches ``need``, and the rows still needed there.

    ``totals`` has one row per distinct value with its row count ``_n`` and the running count ``_n_so_far``.
    """
    hit = totals.where(F.col("_n_so_far") >= need).orderBy(order_col).limit(1).collect()
    if not hit:
        return None
    row = hit[0]
    return row[order_col], int(need - (row["_n_so_far"] - row["_n"]))


def split_chronological(
    df: DataFrame,
    fraction: float = 0.2,
    time_col: str = "order_time",
    customer_col: str = "customer_id",
    rank_col: str = "customer_order_rank",
) -> DataFrame:
    """The earliest ``round(n*(1-f))`` rows by (time, customer, rank) train; the rest validate.

    The cut is found in three narrowing steps, each over a small summary: rows
    per time, then rows per customer within the boundary time, then the rank
    order within the boundary customer at that time. Only that last group,
    one customer's attempts in one hour, is ranked row by row.
    """
    per_time = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    total = int(per_time.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0])
    n_train = train_size(total, fraction)
    if n_train == 0:
        return df.withColumn(SPLIT_COL, F.lit(True))
    # The calendar bounds the hours, so one task can add them up; customers within an hour have no such bound.
    hours = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b_time, need_time = _first_reaching(per_time.withColumn("_n_so_far", F.sum("_n").over(hours)), time_col, n_train)
    t, c = F.col(time_col), F.col(customer_col)
    time_lit = ntz_literal(b_time)
    in_time = df.where(t.eqNullSafe(time_lit))
    per_customer = in_time.groupBy(customer_col).agg(F.count(F.lit(1)).alias("_n"))
    b_cust, need_cust = _first_reaching(running_totals(per_customer, customer_col, ["_n"]), customer_col, need_time)
    cust_lit = ntz_literal(b_cust)
    boundary = in_time.where(c.eqNullSafe(cust_lit))
    ranked = boundary.withColumn(
        SPLIT_COL, F.row_number().over(Window.partitionBy(customer_col).orderBy(F.col(rank_col).asc_nulls_last())) > need_cust
    )
    at_boundary = t.eqNullSafe(time_lit) & c.eqNullSafe(cust_lit)
    later = (t > time_lit) | (t.eqNullSafe(time_lit) & (c > cust_lit))
    others = df.where(~at_boundary).withColumn(SPLIT_COL, F.coalesce(later, F.lit(False)))
    return others.unionByName(ranked)


def _row_hash(df: DataFrame, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def _lowest_per_group(df: DataFrame, quotas: dict, group_col: str | None, seed: int) -> DataFrame:
    """Mark, within each group, the ``quotas[group]`` rows with the lowest seeded hash.

    Rows are hashed with the seed over all their columns and bucketed by the top
    bits of the hash. The per-(group, bucket) counts are a small table whose
    running totals locate one boundary bucket per group; the boundaries (one row
    per group) come back to the driver and enter the plan as literals.
    """
    hashed = df.withColumn("_h", _row_hash(df, seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS).cast("int")
    )
    g = [group_col] if group_col else []
    per_bucket = hashed.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_df = per_bucket.withColumn("_cum", F.sum("_n").over(running))
    boundaries = {}
    for key, quota in quotas.items():
        sel = cum_df if group_col is None else cum_df.where(F.col(group_col) == F.lit(key))
        row = sel.where(F.col("_cum") >= F.lit(quota)).orderBy("_b").limit(1).collect()
        if row:
            boundaries[key] = (int(row[0]["_b"]), int(quota - (row[0]["_cum"] - row[0]["_n"])))
    b, key_col = F.col("_b"), (F.col(group_col) if group_col else None)

    def per_group(expr_for):
        out = None
        for key, bound in boundaries.items():
            cond = F.lit(True) if key_col is None else (key_col == F.lit(key))
            out = (F.when(cond, expr_for(bound)) if out is None else out.when(cond, expr_for(bound)))
        return F.lit(None) if out is None else out

    bucket_bound = per_group(lambda bound: F.lit(bound[0]))
    need = per_group(lambda bound: F.lit(bound[1]))
    marked = hashed.withColumn("_bb", bucket_bound).withColumn("_need", need)
    in_boundary = marked.where(b == F.col("_bb"))
    rank_w = Window.partitionBy(*g, "_b").orderBy("_h", *[F.col(c).asc_nulls_last() for c in df.columns])
    boundary_part = in_boundary.withColumn(SPLIT_COL, F.row_number().over(rank_w) <= F.col("_need"))
    rest = marked.where(F.col("_bb").isNull() | (b != F.col("_bb"))).withColumn(
        SPLIT_COL, F.coalesce(b < F.col("_bb"), F.lit(False))
    )
    return rest.unionByName(boundary_part).select(*df.columns, SPLIT_COL)


def split_random(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split with exactly ``ceil(n*f)`` validation rows chosen by a hash of row content."""
    n = df.count()
    need = validation_size(n, fraction)
    if need == 0:
        return df.withColumn(SPLIT_COL, F.lit(False))
    return _lowest_per_group(df, {None: need}, None, seed)


def stratified_quotas(class_counts: dict, fraction: float) -> dict:
    """Per-class validation counts: n_c*f rounded by largest remainder to sum to ceil(n*f).

    Extra units go to the largest fractional parts; ties go to the larger class.
    """
    n = sum(class_counts.values())
    total = validation_size(n, fraction)
    base = {c: int(math.floor(round(k * fraction, 9))) for c, k in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(
        class_counts,
        key=lambda c: (-(round(class_counts[c] * fraction, 9) - base[c]), -class_counts[c], str(c)),
    )
    for c in order[:rest]:
        base[c] += 1
    return base


def split_stratified(df: DataFrame, label_col: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """As ``split_random``, keeping each class's share in the validation part."""
    counts = {r[0]: int(r[1]) for r in df.groupBy(label_col).count().collect()}
    quotas = stratified_quotas(counts, fraction)
    if sum(quotas.values()) == 0:
        return df.withColumn(SPLIT_COL, F.lit(False))
    return _lowest_per_group(df, quotas, label_col, seed)


def stratified_folds(df: DataFrame, label_col: str, folds: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Assign each row a fold 0..folds-1 so every class spreads over the folds within one row.

    Rows are ranked inside their class by a seeded hash; the rank is
    assembled from per-(class, hash bucket) counts plus a rank inside the
    bucket, so no task receives a whole class. Fold = rank modulo ``folds``.
    """
    hashed = df.withColumn("_h", _row_hash(df, seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS).cast("int")
    )
    per_bucket = hashed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(label_col, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = hashed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(label_col, "_b").orderBy("_h", *[F.col(c).asc_nulls_last() for c in df.columns]))
    )
    ranked = local.join(offsets, [label_col, "_b"])
    return ranked.select(*df.columns, F.pmod(F.col("_off") + F.col("_r") - 1, F.lit(folds)).cast("int").alias(fold_col))
