"""Mixing sources to target weights by fitting each source's budget exactly.

A source's words are counted by exact document length. Whole passes over the
source are taken first, then an even share of every length, and the few words
that are left are fitted by a bounded knapsack over the documents still available.
Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.common import WORD_PATTERN, whole_text
from comeback.sources.store import write_scratch

BUCKET_ROWS = 50_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, the excess is shared again."""
    targets, open_sources, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size], total
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] > most * sizes[i]]
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return targets


def even_share(lengths: np.ndarray, counts: np.ndarray, words: int, offset: float) -> np.ndarray:
    """How many documents of each length to take for about ``words``, every length giving the same share.

    The share is added up from length to length and rounded there, starting at
    ``offset`` (0 to 1), so lengths that a single document has give theirs too.
    The sum is off by less than the longest length.
    """
    room = int((lengths * counts).sum())
    if words >= room:
        return counts.copy()
    order, taken = np.argsort(lengths, kind="stable"), np.zeros(len(lengths), "int64")
    start = int(offset * room)
    marks = [(words * seen + start) // room for seen in [0, *np.cumsum(counts[order]).tolist()]]
    taken[order] = np.diff(marks)
    return taken


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 42, exact_words: int = 1 << 15) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as can be found.

    Very long documents are settled first, then an even share of every other
    length is taken, up to a few documents' words. A bounded knapsack finds the
    best sum of what is still available. If that misses the budget, it is given
    more words, ``exact_words`` or little more.
    """
    rng = np.random.default_rng(seed)
    offset, room = rng.random(), int((lengths * counts).sum())
    long_counts = np.where(lengths > exact_words // 2, counts, 0)
    long_words = int((lengths * long_counts).sum())
    first = even_share(lengths, long_counts, budget * long_words // max(room, 1), offset)
    for_short = budget - int((first * lengths).sum())
    while for_short < 0:  # rounding may take one too many
        held = np.flatnonzero(first)
        enough = held[lengths[held] >= -for_short]
        i = enough[lengths[enough].argmin()] if len(enough) else held[lengths[held].argmax()]
        first[i] -= 1
        for_short += int(lengths[i])
    for i in rng.permutation(np.flatnonzero(long_counts)):  # or too few: what the short ones cannot fill
        more = min(int(counts[i] - first[i]), max(0, for_short - (room - long_words)) // int(lengths[i]))
        first[i] += more
        for_short -= more * int(lengths[i])

    short_counts = counts - long_counts
    longest = int(lengths[short_counts > 0].max(initial=0))
    best, missed = first, for_short
    for window in (min(8 * longest, exact_words), exact_words):
        taken = first + even_share(lengths, short_counts, max(0, for_short - window), offset)
        left = budget - int((taken * lengths).sum())
        taken += _knapsack(lengths, counts - taken, min(left, 2 * exact_words), rng)
        left = budget - int((taken * lengths).sum())
        if left < missed:
            best, missed = taken, left
        if not missed:
            break
    return best


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator) -> np.ndarray:
    """Bounded knapsack: the counts whose sum comes nearest to ``budget`` from below.

    Documents of a length are offered in chunks of 1, 2, 4 and so on. The chunks
    of all lengths come in random order, as the first that reach the budget are taken.
    """
    reach = np.zeros(budget + 1, bool)
    reach[0] = True
    offers, rest, size = [np.zeros((0, 2), "int64")], counts, 1
    while True:
        chunk = np.minimum(rest, size)
        fits = np.flatnonzero((chunk > 0) & (lengths * chunk <= budget))
        if not len(fits):
            break
        offers.append(np.column_stack([fits, chunk[fits]]))
        rest, size = rest - chunk, 2 * size
    steps: list[tuple[int, int, np.ndarray]] = []
    for i, chunk in rng.permutation(np.concatenate(offers)).tolist():
        if reach[budget]:
            break
        words = int(lengths[i]) * chunk
        added = np.zeros_like(reach)
        added[words:] = reach[: budget + 1 - words]
        added &= ~reach
        if added.any():
            steps.append((i, chunk, np.packbits(added)))
            reach |= added
    taken, at = np.zeros(len(lengths), "int64"), int(np.flatnonzero(reach)[-1])
    for i, chunk, added in reversed(steps):
        if added[at >> 3] >> (7 - (at & 7)) & 1:
            taken[i] += chunk
            at -= int(lengths[i]) * chunk
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 42
) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words, its sources weighted by ``weights``.

    Sources in code point order, null last, take the weights in turn. A document's
    size is its number of words; null texts have none and are never taken.
    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` (words
    wanted from the source), ``copies`` and ``taken`` (words the mix takes). No
    document is taken more than ``most`` times, rounded up. Rows that repeat a
    doc_id are chosen one by one; the same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = write_scratch(spark, sizes, "mix-sizes")
    lengths = write_scratch(spark, sizes.groupBy("source", "size").agg(F.count("*").alias("rows")), "mix-lengths")

    # One row per source reaches the driver program.
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [r.words for r in totals]
    targets = source_targets(words, [weights[i % len(weights)] for i in range(len(words))], share * sum(words), most)
    plan = [(r.source, r.words, target, int(target // r.words) if r.words else 0) for r, target in zip(totals, targets)]
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, passes int")

    def fit(frames: pd.DataFrame) -> pd.DataFrame:
        first = frames.iloc[0]
        budget = round(first.target) - int(first.passes) * int(first.source_size)
        frames = frames.sort_values("size", ignore_index=True)
        frames["extra"] = fit_counts(frames["size"].to_numpy(), frames["rows"].to_numpy(), budget, seed)
        return frames[["source", "size", "rows", "extra", "source_size", "target", "passes"]]

    same_source = lengths["source"].eqNullSafe(plan["source"])
    fitted = (
        lengths.where("size > 0")
        .join(F.broadcast(plan), same_source)
        .select(lengths["source"], "size", "rows", "source_size", "target", "passes")
        .groupBy("source")  # a row per length of the source
        .applyInPandas(fit, "source string, size long, rows long, extra long, source_size long, target double, passes int")
    )
    return _choose(sizes, write_scratch(spark, fitted, "mix-counts"), plan, seed)


def rank_documents(sizes: DataFrame, fitted: DataFrame, seed: int) -> DataFrame:
    """Documents with words, and whether each is among the first ``extra`` of its source and length in seeded order.

    Lengths with very many documents are ranked in hash buckets of bounded size.
    """
    keys = ["source_key", "size"]
    named = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("source_key")
    ranked = sizes.where("size > 0").select("doc_id", "source", "size", named).join(
        fitted.select(named, "size", "rows", "extra"), keys
    ).withColumn("hash", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("hash", F.ceil(F.col("rows") / BUCKET_ROWS)))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.where(f"rows > {BUCKET_ROWS}").groupBy(*keys, "bucket").count()
    starts = starts.select(*keys, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*keys, "bucket").orderBy("hash", "doc_id"))
    placed = ranked.withColumn("place", place).join(starts, [*keys, "bucket"], "left")
    chosen = (F.coalesce("before", F.lit(0)) + F.col("place") <= F.col("extra")).cast("int")
    return placed.select("doc_id", "source", "size", chosen.alias("chosen"))


def _choose(sizes: DataFrame, fitted: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The copies of every document; those without words need no place in the order and get none."""
    wordless = sizes.where("size = 0").select("doc_id", "source", "size", F.lit(0).alias("chosen"))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("chosen")).otherwise(0)
    placed = rank_documents(sizes, fitted, seed).unionByName(wordless)
    return placed.join(F.broadcast(plan.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )
