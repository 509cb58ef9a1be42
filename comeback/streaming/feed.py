"""Streaming jobs over the order event feed.

Each job reads the feed folder as a file stream under the declared 15-column
schema and processes everything available (``trigger(availableNow=True)``)
with its progress checkpointed under the shared folder. Micro-batches go
through ``foreachBatch``: each batch writes its output into tables partitioned
by ``batch_id`` with dynamic partition overwrite, so a batch replayed after a
stop replaces its own earlier output and nothing is lost or counted twice.
Result tables are read by merging those batch outputs. Tables of rows by customer
are kept as changes: a batch writes the rows of its own customers only, and
parts of several batches are merged from time to time.

Events are delivered at least once: a redelivery carries the same event_id
with another ``received_at``, and files may come in any order. Landing keeps the
earliest delivery of each event. If that one is read after a later one, it takes
its place: the landed row is withdrawn, and what was derived from it is
corrected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.functions.time import hours_between, order_time
from comeback.operators import features as feats
from comeback.operators import history
from comeback.operators.cleaning import DEFAULT_START_DATE, drop_duplicate_orders, filter_start_date
from comeback.sources import store
from comeback.sources.ingest import order_reject_reason, split_by_rules
from comeback.sources.schemas import FEED_COLUMNS, ORDER_COLUMNS, ORDER_FEED_SCHEMA, ORDER_LOG_SCHEMA

# The feed table of a folder. A pattern, because a stream takes a single file only that way; it also matches a folder of part files.
FEED_GLOB = "order_feed.parque[t]"
BATCH = "batch_id"
BUCKET = "bucket"
# Landed events are dealt into this many stored parts by customer; a batch reads only the parts it touches.
CUSTOMER_BUCKETS = 64
# The copy of the order log has a bucket per so many rows, within these bounds, so that a batch reads little of a large log.
LOG_BUCKET_ROWS = 1_000_000
MAX_LOG_BUCKETS = 16_384
BUCKETS = "buckets"
# A table of rows by customer: its first content, the changes of batches in parts, and the number of the last batch.
START = "start"
LAST_BATCH = "last-batch"
MARK = "is_mark"
MERGED_PARTS = 16
# Landed events replaced by an earlier delivery lie beside their table, with the batch that had landed them.
WITHDRAWN = "withdrawn"
LANDED_IN = "landed_in"
CHANGE = "change"
# The label window: orders dated from this day through the following 179 days.
WINDOW_START = "2017-03-01"
WINDOW_DAYS = 180
LATE_HOURS = 24


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str = "order_feed*.parquet", max_files: int | None = None) -> DataFrame:
    """The feed as a stream of events under the declared schema.

    What ``file_glob`` matches in the folder may be files or folders of part files.
    """
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{feed_dir.rstrip('/')}/{file_glob}")


def stream_folder(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Folder holding a job's checkpoint and tables, keyed by the job and its input."""
    key = hashlib.sha256(f"{source}|{store.STORED_FORMAT}".encode()).hexdigest()[:16]
    return store.store_folder(spark, f"streams/{job}-{key}", root)


def write_batch(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Write one batch's rows as partition ``batch_id``, split further by ``parts``; a replay replaces it."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *parts)
        .parquet(path)
    )


def by_bucket(df: DataFrame, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Rows with the bucket of their customer, gathered by it; large buckets are split over several tasks."""
    return df.withColumn(BUCKET, customer_bucket(buckets)).hint("rebalance", BUCKET)


def customer_bucket(buckets: int = CUSTOMER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def store_log(log: DataFrame, path: str) -> None:
    """Copy the order log by customer bucket; the folder names say how many buckets there are."""
    buckets = min(max(CUSTOMER_BUCKETS, log.count() // LOG_BUCKET_ROWS), MAX_LOG_BUCKETS)
    rows = by_bucket(log.select(*ORDER_COLUMNS), buckets).withColumn(BUCKETS, F.lit(buckets))
    rows.write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(path)


def logged_orders(spark: SparkSession, path: str, customers: DataFrame) -> DataFrame:
    """The stored log's rows in the buckets of ``customers``."""
    log = read_batches(spark, path)
    stored = None if log is None else log.select(BUCKETS).first()
    if stored is None:
        return spark.createDataFrame([], ORDER_LOG_SCHEMA).select(*ORDER_COLUMNS)
    # At most MAX_LOG_BUCKETS numbers.
    touched = [row[0] for row in customers.select(customer_bucket(stored[0])).distinct().collect()]
    return log.where(F.col(BUCKET).isin(touched)).select(*ORDER_COLUMNS)


def of_customers(rows: DataFrame, customers: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``customers``, or with ``left_anti`` all others; a null customer_id is a customer like any other."""
    chosen = customers.select(F.col("customer_id").alias("_chosen"))
    return rows.join(chosen, F.col("customer_id").eqNullSafe(F.col("_chosen")), how)


def part_path(path: str, first: int, last: int) -> str:
    return f"{path}/batches-{first}-{last}"


def live_parts(last: int) -> list[tuple[int, int]]:
    """First and last batch of each part that together hold all changes up to batch ``last``, newest first.

    ``MERGED_PARTS`` parts of one width make one of the next, so their number grows with the logarithm of the batches.
    """
    parts, end = [], last + 1
    while end > 0:
        width = 1
        while end % (width * MERGED_PARTS) == 0:
            width *= MERGED_PARTS
        parts.append((end - width, end - 1))
        end -= width
    return parts


def newest_changes(spark: SparkSession, path: str, parts: list[tuple[int, int]]) -> DataFrame:
    """Of each customer in ``parts``, the mark and the rows written by the batch that changed it last."""
    found = spark.read.option("mergeSchema", "true").parquet(*[part_path(path, *part) for part in parts])
    newest = found.where(MARK).groupBy(F.col("customer_id").alias("_changed")).agg(F.max(BATCH).alias("_newest"))
    same = F.col("customer_id").eqNullSafe(F.col("_changed")) & (F.col(BATCH) == F.col("_newest"))
    return found.join(newest, same, "left_semi")


def change_customers(spark: SparkSession, rows: DataFrame | None, customers: DataFrame, path: str, batch_id: int) -> None:
    """Replace all rows of ``customers`` by ``rows`` in the table at ``path``; other customers' rows are not written.

    The batch writes a part with its rows and one mark per customer, which hides
    the customer's earlier rows. Where ``live_parts`` says so, the part is then
    merged with those before it. A replayed batch writes the same parts again.
    """
    part = customers.select("customer_id", F.lit(True).alias(MARK))
    if rows is not None:
        part = part.unionByName(rows.withColumn(MARK, F.lit(False)), allowMissingColumns=True)
    part.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(part_path(path, batch_id, batch_id))
    first, last = live_parts(batch_id)[0]
    if first < last:
        inside = [(batch_id, batch_id), *[part for part in live_parts(batch_id - 1) if part[0] >= first]]
        newest_changes(spark, path, inside).write.mode("overwrite").parquet(part_path(path, first, last))
    done = spark.createDataFrame([(int(batch_id),)], f"{BATCH} long")
    done.coalesce(1).write.mode("overwrite").parquet(f"{path}/{LAST_BATCH}")


def current_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table kept by ``change_customers``: the start rows of customers not changed since, and the newest of the others."""
    start, done = read_batches(spark, f"{path}/{START}"), read_batches(spark, f"{path}/{LAST_BATCH}")
    if done is None:
        return start
    changes = newest_changes(spark, path, live_parts(done.first()[BATCH]))
    rows = changes.where(~F.col(MARK)).drop(MARK, BATCH)
    if start is None:
        return rows
    return of_customers(start, changes.where(MARK), "left_anti").unionByName(rows, allowMissingColumns=True)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException:
        return None


def landed_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Events landed at ``path`` (by batches below ``before``) and not withdrawn since, with their batch."""
    landed, withdrawn = read_batches(spark, path), read_batches(spark, f"{path}-{WITHDRAWN}")
    if landed is None:
        return None
    if before is not None:
        landed = landed.where(F.col(BATCH) < before)
    if withdrawn is None:
        return landed
    if before is not None:
        withdrawn = withdrawn.where(F.col(BATCH) < before)
    return landed.join(withdrawn.select("event_id", F.col(LANDED_IN).alias(BATCH)), ["event_id", BATCH], "left_anti")


def batch_changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What a batch changed: its new events with ``change`` 1, and those it withdrew with -1."""
    parts = [spark.createDataFrame([], ORDER_FEED_SCHEMA).withColumn(CHANGE, F.lit(0))]
    for found, change in ((read_batches(spark, path), 1), (read_batches(spark, f"{path}-{WITHDRAWN}"), -1)):
        if found is not None:
            parts.append(found.where(F.col(BATCH) == batch_id).select(*FEED_COLUMNS, F.lit(change).alias(CHANGE)))
    return reduce(DataFrame.unionByName, parts)


def run_stream(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process all available input through ``handle`` and wait for it to finish."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivery_order(event: str | None = None) -> F.Column:
    """Sort key of an event's deliveries: by ``received_at``, then by content, nulls last."""
    columns = ["received_at", *[c for c in FEED_COLUMNS if c not in ("event_id", "received_at")]]
    named = [(c, F.col(f"{event}.{c}" if event else c)) for c in columns]
    return F.struct(*[part for c, value in named for part in (value.isNull().alias(f"no_{c}"), value.alias(c))])


def earliest_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the earliest ``received_at``.

    Deliveries received at the same instant are ordered by their content, so
    the pick is deterministic even if they disagree. ``min_by`` is an
    aggregate, combined map-side, so many redeliveries of one event never meet
    in one task.
    """
    picked = events.groupBy("event_id").agg(F.min_by(F.struct(*FEED_COLUMNS), delivery_order()).alias("_e"))
    return picked.select("_e.*")


def land_batch(spark: SparkSession, batch: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Land the batch's events that are new, or earlier deliveries than those landed by earlier batches.

    The landed rows that they replace are written beside the table as withdrawn.
    ``parts`` are further partition columns, at present only the customer bucket.
    """
    place = by_bucket if BUCKET in parts else lambda rows: rows
    first = earliest_deliveries(batch)
    landed = landed_batches(spark, path, before=batch_id)
    if landed is None:
        write_batch(place(first), path, batch_id, *parts)
        return
    # Only the ids of this batch are looked up among the landed ids.
    known = landed.join(first.select("event_id"), "event_id", "left_semi")
    known = known.select("event_id", F.struct(*FEED_COLUMNS).alias("old"), F.col(BATCH).alias(LANDED_IN))
    met = first.join(known, "event_id", "left")
    news = met.where(F.col("old").isNull() | (delivery_order() < delivery_order("old")))
    withdrawn = news.where(F.col("old").isNotNull()).select("old.*", LANDED_IN)
    write_batch(place(withdrawn), f"{path}-{WITHDRAWN}", batch_id, *parts)
    write_batch(place(news.select(*FEED_COLUMNS)), path, batch_id, *parts)


def late_events(events: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Changed events received more than ``late_hours`` after the end of their order hour."""
    ot = order_time("order_date", "order_hour")
    limit = ot + F.make_dt_interval(F.lit(0), F.lit(1 + late_hours))
    return events.where(F.col("received_at") > limit).select(
        "event_id",
        "customer_id",
        ot.alias("order_time"),
        "received_at",
        hours_between(ot, F.col("received_at")).alias("lateness_hours"),
        CHANGE,
    )


def land_and_apply(
    spark: SparkSession,
    job: str,
    feed_dir: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    file_glob: str = "order_feed*.parquet",
    root: str | None = None,
    max_files: int | None = None,
) -> str:
    """Land each event once (earliest delivery) and write rows derived from what each batch changes.

    Per batch: the new events go to ``landed``, and each ``outputs[name]`` of
    the batch's changes (see ``batch_changes``) goes to table ``name``, all as
    partition ``batch_id``. Returns the folder holding the tables.
    """
    folder = stream_folder(spark, job, f"{feed_dir}|{file_glob}", root)
    landed_path = f"{folder}/landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, landed_path, batch_id)
        for name, fn in outputs.items():
            write_batch(fn(batch_changes(spark, landed_path, batch_id)), f"{folder}/{name}", batch_id)

    run_stream(read_feed_stream(spark, feed_dir, file_glob, max_files), f"{folder}/_checkpoint", handle)
    return folder


def land_feed(spark: SparkSession, feed_dir: str, file_glob: str = "order_feed*.parquet", root: str | None = None, max_files: int | None = None) -> str:
    """Land each event once (earliest delivery) and set aside late arrivals in ``late``."""
    return land_and_apply(spark, "land_feed", feed_dir, {"late": late_events}, file_glob, root, max_files)


def landed_events(spark: SparkSession, folder: str, table: str = "landed") -> DataFrame:
    landed = landed_batches(spark, f"{folder}/{table}")
    return spark.createDataFrame([], ORDER_FEED_SCHEMA) if landed is None else landed.select(*FEED_COLUMNS)


def quarantined_late(spark: SparkSession, folder: str) -> DataFrame:
    late = read_batches(spark, f"{folder}/late")
    cols = ["event_id", "customer_id", "order_time", "received_at", "lateness_hours"]
    if late is None:
        return spark.createDataFrame([], "event_id long, customer_id string, order_time timestamp_ntz, received_at timestamp_ntz, lateness_hours long")
    # An event leaves the quarantine when an earlier delivery shows that it came in time.
    return late.groupBy(*cols).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) > 0).select(*cols)


def ingest_feed(spark: SparkSession, feed_dir: str, file_glob: str = "order_feed*.parquet", root: str | None = None, max_files: int | None = None) -> str:
    """Land every accepted event (redeliveries kept) and quarantine rejected ones with a reason."""
    folder = stream_folder(spark, "ingest_feed", f"{feed_dir}|{file_glob}", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_by_rules(batch, order_reject_reason(include_event=True))
        write_batch(accepted, f"{folder}/accepted", batch_id)
        write_batch(rejected, f"{folder}/rejected", batch_id)

    run_stream(read_feed_stream(spark, feed_dir, file_glob, max_files), f"{folder}/_checkpoint", handle)
    return folder


def hourly_counts(spark: SparkSession, feed_dir: str, file_glob: str = "order_feed*.parquet", root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Orders, failures and takings per order hour, revised as late events arrive.

    Each batch writes the per-hour totals of what it changed; the result sums
    them per hour, so an hour reached by a late event is revised.
    """

    def per_hour(events: DataFrame) -> DataFrame:
        return events.groupBy(order_time("order_date", "order_hour").alias("order_time")).agg(
            F.sum(CHANGE).alias("orders"),
            F.sum(F.when(F.col("is_failed") == 1, F.col(CHANGE)).otherwise(0)).alias("failed_orders"),
            F.sum(F.col("amount_paid") * F.col(CHANGE)).alias("amount_paid"),
        )

    folder = land_and_apply(spark, "hourly_counts", feed_dir, {"hours": per_hour}, file_glob, root, max_files)
    deltas = read_batches(spark, f"{folder}/hours")
    if deltas is None:
        return spark.createDataFrame([], "order_time timestamp_ntz, orders long, failed_orders long, amount_paid double")
    return deltas.groupBy("order_time").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("failed_orders").cast("long").alias("failed_orders"),
        F.sum("amount_paid").alias("amount_paid"),
    ).where("orders > 0")


def _window_filter() -> F.Column:
    start = F.lit(WINDOW_START).cast("date")
    return (F.col("order_date") >= start) & (F.col("order_date") <= F.date_add(start, WINDOW_DAYS - 1))


def returning_flags(spark: SparkSession, log: DataFrame, feed_dir: str, file_glob: str = "order_feed*.parquet", root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Return flags per customer, raised as qualifying feed events arrive.

    Starts from every order-log customer flagged 0. Each batch writes, per
    customer among the events it changed, how many are dated in the label window;
    the result sums them. A flag goes from 0 to 1 and stays, unless the order
    that raised it is withdrawn; events outside the window never change it.
    """

    def per_customer(events: DataFrame) -> DataFrame:
        return events.groupBy("customer_id").agg(F.sum(F.when(_window_filter(), F.col(CHANGE)).otherwise(0)).alias("window_orders"), F.sum(CHANGE).alias("seen"))

    folder = land_and_apply(spark, "returning", feed_dir, {"flags": per_customer}, file_glob, root, max_files)
    seed = log.select("customer_id", F.lit(0).cast("long").alias("window_orders"), F.lit(1).cast("long").alias("seen")).distinct()
    deltas = read_batches(spark, f"{folder}/flags")
    if deltas is not None:
        seed = seed.unionByName(deltas.select("customer_id", "window_orders", "seen"))
    totals = seed.groupBy("customer_id").agg(F.sum("window_orders").alias("window_orders"), F.sum("seen").alias("seen")).where("seen > 0")
    return totals.select(
        "customer_id",
        F.when(F.col("window_orders") > 0, 1).otherwise(0).cast("int").alias("is_returning_customer"),
        "window_orders",
    )


LATEST_COLUMNS = ["customer_id", "order_time", "customer_order_rank", "is_failed", "amount_paid", "restaurant_id"]


def _sequence_key() -> F.Column:
    """Sort key of an attempt in its customer's sequence, largest = last."""
    rank = F.col("customer_order_rank")
    return F.struct(
        order_time("order_date", "order_hour").alias("t"),
        rank.isNull().alias("rank_null"),
        rank.alias("rank"),
        *[F.col(c) for c in history.TIEBREAK_COLUMNS],
    )


def refresh_by_customer(
    spark: SparkSession,
    job: str,
    log: DataFrame,
    feed_dir: str,
    compute: Callable[[DataFrame], DataFrame],
    file_glob: str = "order_feed*.parquet",
    root: str | None = None,
    max_files: int | None = None,
    start: DataFrame | None = None,
    touches: str = "true",
    log_version: str = "",
) -> str:
    """Keep ``compute`` current for the customers whose events arrive; return the stream's folder.

    The stream starts from a copy of the order log stored by customer bucket and
    from the ``start`` rows, if given, as the first content of table ``rows``.
    Under another ``log_version`` a new stream starts from the first event.
    Each batch lands its new events, recomputes ``compute`` over the log and all
    landed events of the customers it touches (those with a new or withdrawn
    event for which ``touches`` holds), reading only their buckets, and writes
    these customers' rows as changes to ``rows``. Orders without a customer_id count as one
    customer's.
    """
    folder = stream_folder(spark, job, f"{feed_dir}|{file_glob}|{log_version}", root)
    landed_path, log_path, rows_path = f"{folder}/landed", f"{folder}/log", f"{folder}/rows"
    # Nothing landed yet: whatever an interrupted start left is replaced.
    if read_batches(spark, landed_path) is None:
        store_log(log, log_path)
        if start is not None:
            start.write.mode("overwrite").parquet(f"{rows_path}/{START}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, landed_path, batch_id, BUCKET)
        landed = landed_batches(spark, landed_path, before=batch_id + 1)
        touched = batch_changes(spark, landed_path, batch_id).where(touches).select("customer_id").distinct()
        touched = store.write_scratch(spark, touched, "touched", root)
        buckets = [row[0] for row in touched.select(customer_bucket()).distinct().collect()]
        if not buckets or landed is None:
            change_customers(spark, None, touched, rows_path, batch_id)
            return
        landed = landed.where(F.col(BUCKET).isin(buckets))
        # Without start rows, a customer has rows only while an event that counts is landed.
        concerned = touched if start is not None else of_customers(touched, landed.where(touches))
        past = logged_orders(spark, log_path, touched)
        rows = compute(of_customers(past.unionByName(landed.select(*ORDER_COLUMNS)), concerned))
        change_customers(spark, rows, touched, rows_path, batch_id)

    run_stream(read_feed_stream(spark, feed_dir, file_glob, max_files), f"{folder}/_checkpoint", handle)
    return folder


def stored_rows(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The stream's table ``rows`` with the columns of ``like``; no rows if nothing was stored."""
    stored = current_rows(spark, f"{folder}/rows")
    empty = spark.createDataFrame([], like.schema)
    return empty if stored is None else empty.unionByName(stored, allowMissingColumns=True).select(*like.columns)


def latest_order_upsert(spark: SparkSession, log: DataFrame, feed_dir: str, **kw) -> DataFrame:
    """Each customer's last attempt over the log and the feed, merged as events arrive.

    A late event older than the stored attempt changes nothing.
    """
    payload = F.struct(order_time("order_date", "order_hour").alias("order_time"), *[F.col(c) for c in LATEST_COLUMNS if c != "order_time"])

    def last_attempt(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(F.max_by(payload, _sequence_key()).alias("_row")).select("_row.*").select(*LATEST_COLUMNS)

    start = last_attempt(log.select(*ORDER_COLUMNS))
    folder = refresh_by_customer(spark, "latest_order", log, feed_dir, last_attempt, start=start, **kw)
    return stored_rows(spark, folder, start)


def streaming_gaps(spark: SparkSession, log: DataFrame, feed_dir: str, **kw) -> DataFrame:
    """Gaps and labels over successful attempts, kept current as events arrive."""

    def compute(rows: DataFrame) -> DataFrame:
        return history.order_gaps(rows, count_failed=False)

    start = compute(log.select(*ORDER_COLUMNS))
    folder = refresh_by_customer(spark, "order_gaps", log, feed_dir, compute, start=start, **kw)
    return stored_rows(spark, folder, start)


def incremental_features(
    spark: SparkSession,
    log: DataFrame,
    feed_dir: str,
    start_date: str = DEFAULT_START_DATE,
    stored: DataFrame | None = None,
    stored_vocabulary: feats.Vocabulary | None = None,
    **kw,
) -> DataFrame:
    """The default feature table over log and feed, refreshed for customers with new events.

    ``stored`` is the feature table already built from the log (built here when
    absent). Touched customers' rows are recomputed with a vocabulary fitted on
    their own rows; the merged table gets one indicator per code value seen on
    any dated row of log or feed, so a value first seen in the feed adds a
    column, 0 on older rows.
    """

    def compute(rows: DataFrame) -> DataFrame:
        return feats.engineer_features(rows, count_failed=False, start_date=start_date)[0]

    if stored is None:
        stored, stored_vocabulary = feats.engineer_features(log, count_failed=False, start_date=start_date)
    folder = refresh_by_customer(spark, "features", log, feed_dir, compute, start=stored, **kw)
    found = current_rows(spark, f"{folder}/rows")
    merged = stored if found is None else found
    everything = log.select(*ORDER_COLUMNS).unionByName(landed_events(spark, folder).select(*ORDER_COLUMNS))
    vocab = feats.fit_vocabulary(filter_start_date(everything, start_date))
    seed_vocab = set((stored_vocabulary or feats.Vocabulary()).feature_names())
    fixed = [c for c in stored.columns if c not in seed_vocab]
    indicators = [
        (F.coalesce(F.col(n), F.lit(0)) if n in merged.columns else F.lit(0)).cast("int").alias(n)
        for n in vocab.feature_names()
    ]
    return merged.select(*fixed, *indicators)


def refreshed_scores(
    spark: SparkSession,
    log: DataFrame,
    feed_dir: str,
    vocabulary: feats.Vocabulary,
    score: Callable[[DataFrame], DataFrame],
    start_date: str = DEFAULT_START_DATE,
    **kw,
) -> DataFrame:
    """One stored score per customer with new successful orders, replaced whenever more arrive.

    ``score`` turns feature rows, built with the given code ``vocabulary``,
    into (customer_id, order_time, prediction, score); it gets the last row of
    each customer. Failed attempts change no feature of this mode, so they
    cause no new score.
    """

    def compute(rows: DataFrame) -> DataFrame:
        features, _ = feats.engineer_features(rows, count_failed=False, start_date=start_date, vocabulary=vocabulary)
        return score(history.latest_feature_row(features))

    folder = refresh_by_customer(spark, "scores", log, feed_dir, compute, touches="is_failed = 0", **kw)
    scores = spark.createDataFrame([], "customer_id string, order_time timestamp_ntz, prediction int, score double")
    return stored_rows(spark, folder, scores)
