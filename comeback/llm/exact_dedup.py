"""Exact duplicate documents by grouping whole texts, with the groups stored in buckets.

Documents are grouped by the 64-bit key of their normalised text and the text
itself, so different texts that share a key stay apart. The groups are then
stored by key as an extendible-hash index: a directory of key prefixes names
each key's bucket, and a bucket with too many different texts splits. The
buckets only lay out the stored groups; they do not decide which texts are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import SPACES, whole_text
from comeback.sources.store import write_scratch

HISTOGRAM_BITS = 16


def without_spaces(text: Column) -> Column:
    """The text without its ASCII white-space characters."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), SPACES, text)


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = HISTOGRAM_BITS) -> list[tuple[int, int]]:
    """Directory of an extendible-hash index: the first and last key prefix of each bucket.

    ``counts`` gives the number of texts for each prefix of ``max_depth`` bits.
    Starting from one bucket, each one over ``capacity`` splits in two by its
    next bit, until all fit or the prefix is used up.
    """
    before = [0, *accumulate(counts.get(prefix, 0) for prefix in range(1 << max_depth))]
    buckets, open_buckets = [], [(0, 0)]
    while open_buckets:
        prefix, depth = open_buckets.pop()
        width = max_depth - depth
        first, last = prefix << width, ((prefix + 1) << width) - 1
        if before[last + 1] - before[first] > capacity and depth < max_depth:
            open_buckets += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            buckets.append((first, last))
    return buckets


def build_index(entries: DataFrame, chains: DataFrame, capacity: int) -> DataFrame:
    """Write the index to shared files and read it back: one slot per different text.

    ``chains`` has the different texts of each ``key`` (``text_sha256`` and
    ``group_size``), ``entries`` the documents. A slot adds ``keep_id``, the
    document that stays, and ``bucket``. Equal texts are summed before they are
    shuffled, so one that fills a third of the table takes one slot.
    """
    longest = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("low_id")))
    kept = entries.groupBy("key", "text_sha256").agg((-longest["low_id"]).alias("keep_id"))
    slots = write_scratch(entries.sparkSession, chains.join(kept, ["key", "text_sha256"]), "exact-slots")
    prefix = F.shiftrightunsigned("key", 64 - HISTOGRAM_BITS)
    histogram = slots.groupBy(prefix.alias("prefix")).count().collect()  # at most 2 ** HISTOGRAM_BITS rows
    buckets = split_buckets({r["prefix"]: r["count"] for r in histogram}, capacity)
    directory = [(p, bucket) for bucket, (first, last) in enumerate(buckets) for p in range(first, last + 1)]
    directory = entries.sparkSession.createDataFrame(directory, "prefix long, bucket int")
    owned = slots.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").drop("prefix")
    return write_scratch(entries.sparkSession, owned.repartition("bucket").sortWithinPartitions("key"), "exact-index")


def duplicate_groups(docs: DataFrame, capacity: int = 1 << 17, key: Column | None = None) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal texts the longest original stays, then the one
    with the smallest doc_id. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space). Rows that
    repeat a doc_id count one by one in ``group_size``; ids that are null stay
    only where a text has no other.

    ``capacity`` is the number of different texts that a bucket may hold. ``key``
    replaces the 64-bit hash of column ``text`` that the index is built on.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.length(whole_text()).alias("n_chars"), without_spaces(whole_text()).alias("text")
    ).withColumn("key", F.xxhash64("text") if key is None else key)
    digest = F.sha2("text", 256).alias("text_sha256")
    entries = write_scratch(spark, texts.select("doc_id", "n_chars", "key", digest), "exact-entries")
    # Grouping compares whole texts: each different text of a key is a link of its chain.
    chains = texts.groupBy("key", "text").agg(F.count("*").alias("group_size")).select("key", digest, "group_size")
    index = build_index(entries, chains, capacity)
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
