"""Links between rows: comparing the members of large groups in blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import checkpointed


def blocks_by_key(rows: DataFrame, key: str, member: Column, spread: Column, block_rows: int = 1024) -> DataFrame:
    """Bring together rows that share ``key``, in bounded blocks that cover every pair.

    Keys held by one row are dropped. A key with many rows is cut into blocks of
    about ``block_rows`` by ``spread`` (an even hash), and each pair of blocks
    becomes one row, so no task ever holds a whole hot group. Returns ``cross``
    (true: compare ``left`` with ``right``; false: ``left`` within itself) and
    the two lists of ``member``.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_rows)
    own, other = F.col("own_block"), F.col("other_block")
    return (
        rows.select(key, member.alias("member"), spread.alias("spread"))
        .join(sizes, key)
        .withColumn("own_block", F.pmod("spread", blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .groupBy(key, F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
        .agg(
            F.collect_list(F.when(own <= other, F.col("member"))).alias("left"),
            F.collect_list(F.when(own > other, F.col("member"))).alias("right"),
        )
        .select((F.col("low") < F.col("high")).alias("cross"), "left", "right")
    )


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to ``size`` - 1 linked by index pairs: the smallest item reachable from each."""
    roots = np.arange(size)
    while True:
        lowest = np.minimum(roots[left], roots[right])
        updated = roots.copy()
        np.minimum.at(updated, left, lowest)
        np.minimum.at(updated, right, lowest)
        updated = updated[updated]
        if np.array_equal(updated, roots):
            return roots
        roots = updated


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links given as columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest neighbour, then every node hands its smaller ones
    the smallest of them. Rounds grow with the logarithm of the longest path.
    Each round is checkpointed, so a lost executor costs one round at most.
    Nodes without a link are absent; null ends and self-links are ignored.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = checkpointed(ordered.distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        wide = both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        wide = wide.distinct()
        smallest = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpointed(narrow.union(smallest).distinct())
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
