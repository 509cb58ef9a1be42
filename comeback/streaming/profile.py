"""The order profile, kept current while orders arrive.

Stored is how often each value of each profiled column occurs. Such counts add
up, so a batch stores what it changes, and the profile follows from the sums:
its cost depends on the number of different values, not of orders. Only a
customer's rank and time to the next order depend on the customer's other
orders; for these, the history of the customers in the batch is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators import history
from comeback.operators.profiling import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, QUARTILES
from comeback.operators.ranges import running_totals
from comeback.sources.schemas import ORDER_COLUMNS
from comeback.sources.store import write_scratch
from comeback.streaming import feed

SEQUENCE_COLUMNS = ["customer_order_rank", "time_to_next_order"]
OWN_NUMBERS = [c for c in NUMERIC_COLUMNS if c not in SEQUENCE_COLUMNS]
CODES = [c for c in CATEGORICAL_COLUMNS if c != "customer_id"]
# Customers are too many to count each on its own: there is one count for orders with a customer and one for different customers.
CUSTOMERS = "customers"
KEYS = ["column_name", "value", "code"]
BEFORE_ALL = -1  # the batch number of the profile of the order log alone


def _cell(column: str, value: Column | None = None, code: Column | None = None) -> Column:
    parts = ((value, "double", "value"), (code, "long", "code"))
    return F.struct(F.lit(column).alias("column_name"), *[(F.lit(None) if v is None else v).cast(kind).alias(name) for v, kind, name in parts])


def _counted(rows: DataFrame, cells: list[Column], times: Column) -> DataFrame:
    long = rows.select(times.cast("long").alias("rows"), F.inline(F.array(*cells)))
    return _summed(long.where("value IS NOT NULL OR code IS NOT NULL"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEYS).agg(F.sum("rows").alias("rows")).where("rows <> 0")


def order_counts(orders: DataFrame, times: Column | None = None) -> DataFrame:
    """Value counts of the columns that an order has by itself; each row counts ``times`` times, once by default."""
    has_customer = F.when(F.col("customer_id").isNotNull(), 0)
    cells = [_cell(c, value=F.col(c)) for c in OWN_NUMBERS] + [_cell(c, code=F.col(c)) for c in CODES]
    return _counted(orders, [*cells, _cell("customer_id", code=has_customer)], F.lit(1) if times is None else times)


def sequence_counts(orders: DataFrame, times: int = 1) -> DataFrame:
    """Value counts of ranks and gaps, and the number of customers; ``orders`` has all orders of its customers."""
    gaps = history.order_gaps(orders, count_failed=True)
    customers = orders.where("customer_id IS NOT NULL").select("customer_id").distinct()
    return _counted(gaps, [_cell(c, value=F.col(c)) for c in SEQUENCE_COLUMNS], F.lit(times)).unionByName(
        _counted(customers, [_cell(CUSTOMERS, code=F.lit(0))], F.lit(times))
    )


def profile_of(counts: DataFrame) -> DataFrame:
    """Statistics of the numeric columns and distinct values of the others, from value counts.

    Quartiles are exact and interpolate linearly at position p*(count-1). A
    column without values has count 0.
    """
    numbers = counts.where("value IS NOT NULL").select("column_name", "value", "rows")
    mean = (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean")
    # One row per profiled column.
    means = F.broadcast(numbers.groupBy("column_name").agg(mean))
    totals = running_totals(numbers, "value", ["rows"], group="column_name").join(means, "column_name")

    def value_at(place: Column) -> Column:
        return F.min(F.when(F.col("rows_so_far") > place, F.col("value")))

    places = {f"q{round(100 * p)}": p * (F.col("rows_total") - 1) for p in QUARTILES}
    squares = F.sum(F.col("rows") * (F.col("value") - F.col("mean")) ** 2)
    found = totals.groupBy("column_name", "mean", F.col("rows_total").alias("count")).agg(
        F.sqrt(F.try_divide(squares, F.max("rows_total") - 1)).alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *[F.struct(value_at(F.floor(h)).alias("below"), value_at(F.ceil(h)).alias("above"), F.max(h - F.floor(h)).alias("part")).alias(q) for q, h in places.items()],
    )
    between = {q: F.col(f"{q}.below") + F.col(f"{q}.part") * (F.col(f"{q}.above") - F.col(f"{q}.below")) for q in places}
    numeric = found.select("column_name", "count", "mean", "stddev", "min", *[v.alias(q) for q, v in between.items()], "max")

    codes = counts.where("code IS NOT NULL")
    customers = codes.where(F.col("column_name") == CUSTOMERS).select(F.lit("customer_id").alias("column_name"), F.col("rows").alias("customers"))
    others = codes.where(F.col("column_name") != CUSTOMERS).groupBy("column_name").agg(F.sum("rows").alias("code_count"), F.count("*").alias("codes"))
    names = counts.sparkSession.createDataFrame([(c, c in CATEGORICAL_COLUMNS) for c in NUMERIC_COLUMNS + CATEGORICAL_COLUMNS], "column_name string, is_code boolean")
    every = names.join(numeric, "column_name", "left").join(others, "column_name", "left").join(customers, "column_name", "left")
    distinct = F.coalesce("customers", "codes", F.lit(0))
    return every.select(
        "column_name",
        F.coalesce("count", "code_count", F.lit(0)).alias("count"),
        *["mean", "stddev", "min", *places, "max"],
        F.when(F.col("is_code"), distinct).alias("distinct_values"),
    )


def add_counts(spark: SparkSession, changes: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's changes of the counts; parts of several batches are added up from time to time."""
    changes.write.mode("overwrite").parquet(feed.part_path(path, batch_id, batch_id))
    first, last = feed.live_parts(batch_id)[0]
    if first < last:
        inside = [(batch_id, batch_id), *[part for part in feed.live_parts(batch_id - 1) if part[0] >= first]]
        parts = spark.read.parquet(*[feed.part_path(path, *part) for part in inside])
        _summed(parts).write.mode("overwrite").parquet(feed.part_path(path, first, last))


def current_counts(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The value counts after batch ``batch_id``."""
    parts = [feed.part_path(path, *part) for part in feed.live_parts(batch_id)]
    return _summed(spark.read.parquet(f"{path}/{feed.START}", *parts))


def refreshed_profile(
    spark: SparkSession,
    log: DataFrame,
    feed_dir: str,
    file_glob: str = "order_feed*.parquet",
    root: str | None = None,
    max_files: int | None = None,
    log_version: str = "",
) -> DataFrame:
    """The profile of the uncleaned order log and all events so far, each event once.

    Every batch stores its changes of the counts and the profile that they give.
    A replayed batch writes the same again. Under another ``log_version`` a new
    stream starts from the first event.
    """
    folder = feed.stream_folder(spark, "profile", f"{feed_dir}|{file_glob}|{log_version}", root)
    landed_path, log_path, counts_path, profile_path = (f"{folder}/{name}" for name in ("landed", "log", "counts", "profile"))

    def store_profile(batch_id: int) -> None:
        counts = write_scratch(spark, current_counts(spark, counts_path, batch_id), "value-counts", root)
        feed.write_batch(profile_of(counts).coalesce(1), profile_path, batch_id)

    # Written last at the start: without it, whatever an interrupted start left is replaced.
    if feed.read_batches(spark, profile_path) is None:
        feed.store_log(log, log_path)
        orders = log.select(*ORDER_COLUMNS)
        order_counts(orders).unionByName(sequence_counts(orders)).write.mode("overwrite").parquet(f"{counts_path}/{feed.START}")
        store_profile(BEFORE_ALL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.land_batch(spark, batch, landed_path, batch_id, feed.BUCKET)
        changed = feed.batch_changes(spark, landed_path, batch_id)
        touched = write_scratch(spark, changed.select("customer_id").distinct(), "touched", root)
        buckets = [row[0] for row in touched.select(feed.customer_bucket()).distinct().collect()]
        logged = feed.logged_orders(spark, log_path, touched)

        def orders_before(batch: int) -> DataFrame:
            landed = feed.landed_batches(spark, landed_path, before=batch)
            known = [logged] if landed is None else [logged, landed.where(F.col(feed.BUCKET).isin(buckets)).select(*ORDER_COLUMNS)]
            return feed.of_customers(reduce(DataFrame.unionByName, known), touched)

        changes = order_counts(changed, F.col(feed.CHANGE)).unionByName(sequence_counts(orders_before(batch_id + 1)))
        changes = changes.unionByName(sequence_counts(orders_before(batch_id), times=-1))
        add_counts(spark, _summed(changes), counts_path, batch_id)
        store_profile(batch_id)

    feed.run_stream(feed.read_feed_stream(spark, feed_dir, file_glob, max_files), f"{folder}/_checkpoint", handle)
    profiles = feed.read_batches(spark, profile_path)
    newest = profiles.agg(F.max(feed.BATCH)).first()[0]
    return profiles.where(F.col(feed.BATCH) == newest).drop(feed.BATCH)
