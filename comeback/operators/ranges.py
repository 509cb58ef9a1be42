"""Running totals over ordered rows that no single task has to sort.

The rows are cut into ranges that hold about equally many of them, wherever
their values lie. Totals run inside each range; one offset per range, from a
table of range totals, does the rest. The results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024
# Borders are searched in two steps: first among every STEP-th, then among the STEP that follow.
STEP = 32


def range_borders(rows: DataFrame, order_col: str, ranges: int = RANGES) -> Column:
    """Sorted values of ``order_col`` from the ``ranges`` rows with the lowest hashes: ``all`` of them, and each STEP-th.

    A fair sample, and the same one whenever the rows are read again.
    """
    present = rows.where(F.col(order_col).isNotNull())
    picked = present.select(F.col(order_col).alias("_border"), F.xxhash64(*rows.columns).alias("_h")).orderBy("_h", "_border").limit(ranges)
    borders = picked.agg(F.array_sort(F.collect_list("_border")).alias("all"))
    return borders.select(F.struct("all", F.filter("all", lambda _, place: place % STEP == 0).alias("steps"))).scalar()


def with_range(rows: DataFrame, order_col: str) -> DataFrame:
    """Add ``_range``: how many borders are at or below the row's value; 0 for null."""
    value = F.col(order_col)

    def reached(borders: Column) -> Column:
        return F.size(F.filter(borders, lambda border: border <= value))

    skipped = F.greatest(reached(F.col("_borders.steps")) - 1, F.lit(0)) * STEP
    place = skipped + reached(F.slice("_borders.all", skipped + 1, F.lit(STEP)))
    return rows.withColumn("_borders", range_borders(rows, order_col)).select(*rows.columns, F.greatest(place, F.lit(0)).alias("_range"))


def running_totals(rows: DataFrame, order_col: str, sums: list[str], group: str | None = None, descending: bool = False) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each column in ``sums``.

    ``so_far`` adds up the rows of the same ``group`` up to and including this
    one in the order of ``order_col`` (null lowest), ``total`` all of them. Each
    value of ``order_col`` may occur once per group. The table of range totals
    has at most ``RANGES + 1`` rows per group.
    """
    groups = [group] if group else []

    def ordered(column: str) -> Column:
        return F.col(column).desc() if descending else F.col(column).asc()

    ranged = with_range(rows, order_col)
    inside = Window.partitionBy(*groups, "_range").orderBy(ordered(order_col)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = ranged.groupBy(*groups, "_range").agg(*[F.sum(name).alias(name) for name in sums])
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(ordered("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}_before") for name in sums],
        *[F.sum(name).over(whole).alias(f"{name}_total") for name in sums],
    )
    local = ranged.select("*", *[F.sum(name).over(inside).alias(f"_{name}_inside") for name in sums])
    return local.join(offsets, [*groups, "_range"]).select(
        *rows.columns,
        *[(F.col(f"_{name}_before") + F.col(f"_{name}_inside")).alias(f"{name}_so_far") for name in sums],
        *[f"{name}_total" for name in sums],
    )
