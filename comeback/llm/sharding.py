"""Sharding through fixed virtual slots.

A record's id hashes to one of several thousand slots and never changes slot. A
small slot-to-shard map places the slots; rebalancing edits that map and stores
it as a new version, so only the records of the moved slots change shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.common import whole_text
from comeback.sources.store import write_scratch

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int, bytes long"


def first_map(slots: int, shards: int) -> list[int]:
    """The shard of each slot before any size is known: slots dealt in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(placed: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a slot map until no move brings the fullest and emptiest shards closer.

    Each step moves from the fullest shard the slot that best halves the
    difference to the emptiest one. Shards that the map doesn't know yet are
    empty and fill up this way.
    """
    placed, load = list(placed), [0] * shards
    for slot, shard in enumerate(placed):
        load[shard] += sizes[slot]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        moves = [(abs(gap - 2 * sizes[slot]), slot) for slot, shard in enumerate(placed) if shard == full and 0 < sizes[slot] < gap]
        if not moves:
            return placed
        slot = min(moves)[1]
        placed[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def stored_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """Latest version of the slot map at ``path`` and its shard for each slot; version 0 if there is none."""
    try:
        rows = spark.read.schema(MAP_SCHEMA).parquet(path).collect()  # a row per slot and version
    except AnalysisException:
        return 0, []
    version = max((r.version for r in rows), default=0)
    return version, [r.shard for r in sorted(rows, key=lambda r: r.slot or 0) if r.version == version]


def shard_documents(docs: DataFrame, map_path: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Spread documents over ``shards`` of near equal bytes.

    A document weighs the UTF-8 bytes of its text (null: none) plus one. The
    latest map at ``map_path`` is edited for the present sizes and stored there
    as the next version; without one, slots start dealt in turn. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position``, the document's place in its shard, without gaps from 0.
    Repeated rows get places of their own; null ids share one slot.
    """
    spark = docs.sparkSession
    records = write_scratch(
        spark,
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
            F.crc32(whole_text().cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        ),
        "sharded-records",
    )
    held = {r.virtual_slot: r for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    sizes = [held[slot].bytes if slot in held else 0 for slot in range(slots)]
    version, placed = stored_map(spark, map_path)
    placed = rebalance(placed or first_map(slots, shards), sizes, shards)
    edited = [(version + 1, slot, shard, sizes[slot]) for slot, shard in enumerate(placed)]
    spark.createDataFrame(edited, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(map_path)

    starts, filled = [], [0] * shards
    for slot, shard in enumerate(placed):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += held[slot].rows if slot in held else 0
    starts = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, before long"))  # a row per slot
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.withColumn("place", place).join(starts, "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place") - 1).alias("position")
    )
