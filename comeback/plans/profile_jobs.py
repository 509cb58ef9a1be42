"""Exploratory profile of the uncleaned order log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators import history, profiling
from comeback.plans.sql_parts import gaps_counting_failed
from comeback.sources import store
from comeback.sources.readers import read_order_log

_GAPS = gaps_counting_failed("order_log")


def _profiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order-log rows with gaps and labels computed with failed attempts counted."""
    return history.order_gaps(read_order_log(spark, tables_dir), count_failed=True)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of each raw order-log column."""
    return profiling.column_types(read_order_log(spark, tables_dir))


def _numeric_columns(spark: SparkSession, gaps: DataFrame) -> DataFrame:
    """The six numeric columns written once under the shared folder.

    Exact quartiles take a few passes over these columns; reading a written
    table replays a scan instead of the gaps computation.
    """
    path = f"{store.store_folder(spark, 'work')}/profile-{uuid.uuid4().hex}"
    gaps.select(*profiling.NUMERIC_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the six numeric columns."""
    return profiling.numeric_summary(_numeric_columns(spark, _profiled(spark, tables_dir)))


def _numeric_sql() -> str:
    parts = []
    for c in profiling.NUMERIC_COLUMNS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({x}) AS BIGINT) AS count, avg({x}) AS mean, "
            f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS stddev, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, "
            f"max({x}) AS max FROM g"
        )
    return f"WITH g AS ({_GAPS})\n" + "\nUNION ALL\n".join(parts)


PROFILE_NUMERIC_SQL = _numeric_sql()


def approx_profile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles of the six numeric columns in one pass."""
    return profiling.approx_quartiles(_profiled(spark, tables_dir))


def profile_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hundred equal-width bin counts per numeric column."""
    return profiling.histograms(_profiled(spark, tables_dir))


def _hist_sql() -> str:
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM g WHERE {c} IS NOT NULL"
        for c in profiling.NUMERIC_COLUMNS
    )
    return f"""
WITH g AS ({_GAPS}),
l AS ({unions}),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY column_name),
x AS (SELECT l.column_name, l.v, b.lo, b.hi, (b.hi - b.lo) / 100.0 AS w,
             least(greatest(CAST(floor((l.v - b.lo) / ((b.hi - b.lo) / 100.0)) AS INTEGER) + 1, 1), 100) AS guess
      FROM l JOIN b USING (column_name) WHERE b.hi > b.lo),
c AS (SELECT column_name,
             CASE WHEN v < lo + (guess - 1) * w THEN guess - 1
                  WHEN v >= lo + guess * w AND guess < 100 THEN guess + 1 ELSE guess END AS bin,
             count(*) AS rows
      FROM x GROUP BY ALL),
grid AS (SELECT column_name, lo, hi, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM b WHERE hi > lo)
SELECT grid.column_name, grid.bin, grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 100.0) AS lower,
       grid.lo + grid.bin * ((grid.hi - grid.lo) / 100.0) AS upper, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.bin = c.bin
UNION ALL
SELECT b.column_name, 1, b.lo, b.hi, CAST((SELECT count(*) FROM l WHERE l.column_name = b.column_name) AS BIGINT)
FROM b WHERE b.hi = b.lo
"""


PROFILE_HISTOGRAMS_SQL = _hist_sql()


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations between the six numeric columns."""
    return profiling.correlations(_profiled(spark, tables_dir))


def _corr_sql() -> str:
    cols = profiling.NUMERIC_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
            val = "1.0" if a == b else f"corr({xa}, {xb})"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                f"AND var_pop({xa}) > 0 AND var_pop({xb}) > 0 THEN {val} END AS pearson FROM g"
            )
    return f"WITH g AS ({_GAPS})\n" + "\nUNION ALL\n".join(parts)


PROFILE_CORRELATIONS_SQL = _corr_sql()


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of each categorical column."""
    return profiling.distinct_counts(read_order_log(spark, tables_dir))


PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM order_log"
    for c in profiling.CATEGORICAL_COLUMNS
)


def approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of the categorical columns, for very large logs."""
    return profiling.approx_distinct_counts(read_order_log(spark, tables_dir))


def profile_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of the failure flag, the three codes and the order-level label."""
    return profiling.value_frequencies(_profiled(spark, tables_dir))


PROFILE_FREQUENCIES_SQL = f"WITH g AS ({_GAPS})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS rows FROM g GROUP BY {c}"
    for c in profiling.FREQUENCY_COLUMNS
)


def profile_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per day of month, weekday, month and year."""
    return profiling.seasonality(read_order_log(spark, tables_dir))


PROFILE_SEASONALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS part, CAST({e} AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS rows FROM order_log GROUP BY 2"
    for p, e in [
        ("day_of_month", "dayofmonth(order_date)"),
        ("day_of_week", "isodow(order_date) - 1"),
        ("month", "month(order_date)"),
        ("year", "year(order_date)"),
    ]
)


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One long table combining every profile of the uncleaned log.

    Rows are ``(section, column_name, item, value)``: the item names a statistic,
    a bin, a pair partner or a value, and ``value`` is its number.
    """
    log = read_order_log(spark, tables_dir)
    gaps = history.order_gaps(log, count_failed=True)
    types = profiling.column_types(log).select(
        F.lit("columns").alias("section"),
        "column_name",
        F.concat(F.lit("non_null:"), F.col("data_type")).alias("item"),
        F.col("non_null").cast("double").alias("value"),
    )
    numeric = profiling.numeric_summary(_numeric_columns(spark, gaps))
    stats = numeric.select(
        F.lit("numeric").alias("section"),
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value"))
                    for s in ("count", "mean", "stddev", "min", "q25", "q50", "q75", "max")
                ]
            )
        ),
    )
    hist = profiling.histograms(gaps).select(
        F.lit("histogram").alias("section"), "column_name", F.concat(F.lit("bin:"), F.col("bin").cast("string")).alias("item"), F.col("rows").cast("double").alias("value")
    )
    corr = profiling.correlations(gaps).select(
        F.lit("correlation").alias("section"), F.col("col_a").alias("column_name"), F.col("col_b").alias("item"), F.col("pearson").alias("value")
    )
    card = profiling.distinct_counts(log).select(
        F.lit("cardinality").alias("section"), "column_name", F.lit("distinct_values").alias("item"), F.col("distinct_values").cast("double").alias("value")
    )
    freq = profiling.value_frequencies(gaps).select(
        F.lit("frequency").alias("section"), "column_name", F.coalesce(F.col("value").cast("string"), F.lit("null")).alias("item"), F.col("rows").cast("double").alias("value")
    )
    season = profiling.seasonality(log).select(
        F.lit("seasonality").alias("section"), F.col("part").alias("column_name"), F.col("value").cast("string").alias("item"), F.col("rows").cast("double").alias("value")
    )
    out = types
    for part in (stats, hist, corr, card, freq, season):
        out = out.unionByName(part)
    return out


def _columns_sql() -> str:
    from comeback.sources.schemas import ORDER_LOG_SCHEMA

    return "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
        f"CAST(count({f.name}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM order_log"
        for i, f in enumerate(ORDER_LOG_SCHEMA.fields)
    )


PROFILE_COLUMNS_SQL = _columns_sql()
