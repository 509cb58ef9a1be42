"""Exploratory profile of an order table: types, statistics, histograms, correlations, counts.

Profiles are long tables (one row per column, or per column and value) built
with a single pass where the statistic allows it. Columns are unpivoted with
``inline`` so that the aggregate that follows combines map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.time import calendar_columns

NUMERIC_COLUMNS = [
    "order_hour",
    "customer_order_rank",
    "voucher_amount",
    "delivery_fee",
    "amount_paid",
    "time_to_next_order",
]
CATEGORICAL_COLUMNS = [
    "customer_id",
    "is_failed",
    "restaurant_id",
    "city_id",
    "payment_id",
    "platform_id",
    "transmission_id",
]
FREQUENCY_COLUMNS = ["is_failed", "payment_id", "platform_id", "transmission_id", "is_returning_customer"]
HISTOGRAM_BINS = 100


def unpivot(df: DataFrame, columns: list[str], value_type: str, name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(name, value)`` of the given columns, values cast to ``value_type``."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns])
    return df.select(F.inline(cells))


def column_types(df: DataFrame) -> DataFrame:
    """Position, Spark type name, non-null count and row count of every column."""
    counts = df.agg(
        F.count(F.lit(1)).cast("long").alias("_total"),
        *[F.count(F.col(c)).cast("long").alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(cells), F.col("_total").alias("total_rows")).select(
        "column_name", F.col("position").cast("int"), "data_type", "non_null", "total_rows"
    )


QUARTILES = (0.25, 0.5, 0.75)
# Buckets per range and pass of the exact selection; each pass collects at most
# (open ranges) x SELECTION_BUCKETS counts.
SELECTION_BUCKETS = 256


def order_statistics(long: DataFrame, wanted: dict[str, set[int]], bounds: dict[str, tuple[float, float]]) -> dict[tuple[str, int], float]:
    """Exact values at 0-based ranks of each column's sorted non-null values.

    ``long`` holds ``(column_name, value)`` rows without nulls. Each pass
    counts the values of every open range in equal-width buckets, one
    aggregate over all ranges together, and narrows each wanted rank to the
    bucket holding it (its new range runs from that bucket's smallest to its
    largest value). A range that holds a single value is resolved. Only the
    bucket counts reach the driver, never the values themselves, so memory
    does not grow with the number of rows or of distinct values.
    """
    spark = long.sparkSession
    # Per wanted rank: (column, rank) -> [lo, hi, rows below lo]
    state = {(c, k): [bounds[c][0], bounds[c][1], 0] for c, ks in wanted.items() for k in ks}
    done: dict[tuple[str, int], float] = {}
    while True:
        for key, (lo, hi, _) in list(state.items()):
            if lo == hi:
                done[key] = lo
                del state[key]
        if not state:
            return done
        ranges = sorted({(c, st[0], st[1]) for (c, _), st in state.items()})
        table = spark.createDataFrame(
            [(i, c, lo, hi) for i, (c, lo, hi) in enumerate(ranges)],
            "range_id int, column_name string, lo double, hi double",
        )
        v, lo_c, hi_c = F.col("value"), F.col("lo"), F.col("hi")
        # One row per open range: a bounded broadcast.
        inside = long.join(F.broadcast(table), "column_name").where((v >= lo_c) & (v <= hi_c))
        bucket = F.least(
            F.floor((v - lo_c) / (hi_c - lo_c) * F.lit(SELECTION_BUCKETS)).cast("int"), F.lit(SELECTION_BUCKETS - 1)
        )
        counts = (
            inside.groupBy("range_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"))
            .collect()
        )
        per_range: dict[int, list] = {}
        for r in counts:
            per_range.setdefault(r["range_id"], []).append((r["bucket"], r["n"], r["vmin"], r["vmax"]))
        index = {rng: i for i, rng in enumerate(ranges)}
        for (c, k), st in state.items():
            cum = st[2]
            for _, n, vmin, vmax in sorted(per_range[index[(c, st[0], st[1])]]):
                if k < cum + n:
                    st[0], st[1], st[2] = vmin, vmax, cum
                    break
                cum += n


def exact_quantiles(long: DataFrame, stats: dict[str, tuple[int, float, float]], probs=QUARTILES) -> dict[tuple[str, float], float]:
    """Linearly interpolated quantiles at position p*(count-1), from exact order statistics."""
    wanted: dict[str, set[int]] = {}
    for c, (n, _, _) in stats.items():
        if n:
            for p in probs:
                h = p * (n - 1)
                wanted.setdefault(c, set()).update({math.floor(h), math.ceil(h)})
    values = order_statistics(long, wanted, {c: (lo, hi) for c, (_, lo, hi) in stats.items() if stats[c][0]})
    out: dict[tuple[str, float], float] = {}
    for c, (n, _, _) in stats.items():
        for p in probs:
            if not n:
                out[(c, p)] = None
                continue
            h = p * (n - 1)
            a, b = values[(c, math.floor(h))], values[(c, math.ceil(h))]
            out[(c, p)] = a + (h - math.floor(h)) * (b - a)
    return out


def numeric_summary(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column (nulls skipped).

    Quartiles are exact and interpolate linearly at position p*(count-1); they
    come from ``exact_quantiles``, whose memory does not grow with the data.
    """
    long = unpivot(df, columns, "double").where(F.col("value").isNotNull())
    v = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(v).cast("long").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    rows = {r["column_name"]: r for r in stats.collect()}
    q = exact_quantiles(long, {c: (r["count"], r["min"], r["max"]) for c, r in rows.items()})
    spark = df.sparkSession
    out = []
    for c in columns:
        r = rows.get(c)
        if r is None:
            out.append((c, 0, None, None, None, None, None, None, None))
            continue
        sd = r["stddev"] if r["count"] >= 2 else None
        out.append((c, r["count"], r["mean"], sd, r["min"], q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], r["max"]))
    return spark.createDataFrame(
        out,
        "column_name string, count long, mean double, stddev double, min double, q25 double, q50 double, q75 double, max double",
    )


def approx_quartiles(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Estimated quartiles in one pass with mergeable sketches; rank error about n/accuracy."""
    long = unpivot(df, columns, "double")
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("column_name").agg(q.alias("_q")).select(
        "column_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def histograms(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bin counts between each column's min and max; the last bin holds the max.

    Bin ``b`` covers ``[min + (b-1)*w, min + b*w)`` with ``w = (max - min)/bins``.
    A constant column gives one bin with lower = upper = the value; an all-null
    column gives no rows.
    """
    long = unpivot(df, columns, "double").where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # One row per profiled column: a bounded broadcast.
    with_bounds = long.join(F.broadcast(bounds), "column_name")
    v, lo = F.col("value"), F.col("_lo")
    guess = F.least(F.greatest(F.floor((v - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    b = (
        F.when(F.col("_hi") == lo, F.lit(1))
        .when(v < lo + (guess - 1) * w, guess - 1)
        .when((v >= lo + guess * w) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = with_bounds.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    grid = bounds.select(
        "column_name",
        "_lo",
        "_hi",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    gw = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * gw).alias("lower"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * gw).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def correlations(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are non-null.

    One aggregate computes every unordered pair; null when fewer than two such
    rows or when either column is constant over them.
    """
    aggs: list[Column] = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        aa, bb = F.when(both, a), F.when(both, b)
        aggs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.corr(aa, bb).alias(f"r_{i}_{j}"),
            F.var_pop(aa).alias(f"va_{i}_{j}"),
            F.var_pop(bb).alias(f"vb_{i}_{j}"),
        ]
    row = df.agg(*aggs)
    cells = []
    for i, j in pairs:
        n, r = F.col(f"n_{i}_{j}"), F.col(f"r_{i}_{j}")
        defined = (n >= 2) & (F.col(f"va_{i}_{j}") > 0) & (F.col(f"vb_{i}_{j}") > 0)
        value = F.when(defined, F.lit(1.0) if i == j else r)
        cells.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"), value.alias("pearson")))
        if i != j:
            cells.append(F.struct(F.lit(columns[j]).alias("col_a"), F.lit(columns[i]).alias("col_b"), value.alias("pearson")))
    return row.select(F.inline(F.array(*cells)))


def distinct_counts(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per column.

    One distinct aggregate per column, unioned: each branch shuffles only that
    column's distinct values, instead of the row-multiplying expansion Spark
    uses for several ``count(DISTINCT ...)`` in one aggregate.
    """
    parts = [
        df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct().agg(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).cast("long").alias("distinct_values")
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_counts(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct counts per column with HyperLogLog sketches, one pass; small counts are exact."""
    sketches = [F.hll_sketch_agg(F.col(c).cast("string"), log_buckets) for c in columns]
    row = df.agg(*[F.coalesce(F.hll_sketch_estimate(s), F.lit(0)).alias(f"_d{i}") for i, s in enumerate(sketches)])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct_values")) for i, c in enumerate(columns)]
    )
    return row.select(F.inline(cells))


def value_frequencies(df: DataFrame, columns: list[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """Rows per value of each column; null values form their own row."""
    return unpivot(df, columns, "bigint").groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def seasonality(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Rows per day of month, weekday (Monday 0), month and year of ``date_col``."""
    cal = calendar_columns(date_col)
    parts = ["day_of_month", "day_of_week", "month", "year"]
    wide = df.select(*[cal[p].alias(p) for p in parts])
    return (
        unpivot(wide, parts, "int", name="part", value="value")
        .where(F.col("value").isNotNull())
        .groupBy("part", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
