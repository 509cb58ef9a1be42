"""Collocations: phrases of two to five words that occur more often than their parts explain.

Counting follows the stripes pattern. Each prefix of words keys a stripe, an
associative counter of the words that follow it; stripes of the same prefix are
merged element by element. A merged stripe holds the counts of all phrases that
extend its prefix by a word, and the greatest of them says whether the prefix
occurs only as part of a longer phrase.

Stripes grow by one word per pass over the texts. A phrase can only be frequent
if the two phrases one word shorter inside it are, so a pass skips all places
where the last one found none. It knows them by a bit table of fixed size; a
place let through by chance is counted and then falls below the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches, whole_text
from comeback.sources.store import write_scratch

LANGUAGE_UNKNOWN = "und"
SLICE_BYTES = 16 << 20
FILTER_BITS = 27
WIDE_SHARE = 1000  # the stripe of a prefix that holds over a thousandth of all words is cut into CELLS
CELLS = 64
PARTS = 64

_GAP, _BREAK = 1, 2
SEPARATORS = np.zeros(256, "uint8")
SEPARATORS[list(b" \t")] = _GAP
SEPARATORS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
LOWER = np.arange(256, dtype="uint8")
LOWER[65:91] += 32
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "uint64")

_random = np.random.default_rng(0)
BYTE_HASHES, PLACE_HASHES = _random.integers(1, 1 << 63, 256, "uint64"), _random.integers(1, 1 << 63, 4096, "uint64") | np.uint64(1)


def split_words(data: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of UTF-8 bytes, ASCII letters lower-cased, and the number of the piece that each lies in."""
    kinds = SEPARATORS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype("int8")))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.searchsorted(np.flatnonzero(kinds == _BREAK), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype("int32")
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])), pieces


def slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[tuple[str, np.ndarray]]:
    """The whole texts of each language, joined and cut at piece ends into slices of about ``slice_bytes``."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast("binary").to_pylist()):
            held.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            full = [lang] if sizes[lang] >= slice_bytes else list(held) if sizes.total() >= 2 * slice_bytes else []
            for name in full:
                yield from _cut(name, b"\n".join(held.pop(name)), slice_bytes)
                del sizes[name]
    for lang, texts in held.items():
        yield from _cut(lang, b"\n".join(texts), slice_bytes)


def _cut(lang: str, text: bytes, slice_bytes: int) -> Iterator[tuple[str, np.ndarray]]:
    data, start = np.frombuffer(text, "uint8"), 0
    while start < len(data):
        end = start + slice_bytes
        while end < len(data):  # a piece may be longer than a slice
            found = np.flatnonzero(SEPARATORS[data[end : end + slice_bytes]] == _BREAK)
            end += int(found[0]) if len(found) else slice_bytes
            if len(found):
                break
        yield lang, data[start:end]
        start = end


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A hash of each word's bytes. It only has to spread words well; equal hashes of different words do no harm."""
    if not len(words):
        return np.zeros(0, "uint64")
    offsets = np.frombuffer(words.buffers()[1], "int32")[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], "uint8")[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    mixed = np.add.reduceat(BYTE_HASHES[data] * PLACE_HASHES[place % len(PLACE_HASHES)], starts)
    return (mixed ^ (mixed >> np.uint64(32))) * SPREAD[0]


def mix_words(hashes: list[np.ndarray], mixed: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their first, second, ... words, starting from ``mixed``."""
    for spread, word in zip(SPREAD, hashes):
        mixed = (mixed ^ word) * spread
        mixed = mixed ^ (mixed >> np.uint64(29))
    return mixed


def phrase_slots(hashes: list[np.ndarray], langs: np.ndarray) -> np.ndarray:
    """Slots in the bit table for phrases given by the hashes of their words and of their language."""
    return mix_words(hashes, langs) >> np.uint64(64 - FILTER_BITS)


def slice_stripes(lang: str, data: np.ndarray, bundles: int, m: int, known: np.ndarray | None = None, wide: Sequence[str] = ()) -> pa.RecordBatch | None:
    """Stripes of all prefixes of ``m`` words in one slice of text, packed into ``bundles`` by their prefix.

    ``known`` is the bit table of the frequent phrases of ``m`` words. ``wide``
    prefixes have their stripes cut by the next word and spread over CELLS bundles.
    """
    words, pieces = split_words(data)
    coded = words.dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    if len(codes) <= m:
        return None
    hashes = word_hashes(names)
    at = np.arange(len(codes))
    if m:
        worded = hashes[codes]
        slots = phrase_slots([worded[i : len(codes) - m + 1 + i] for i in range(m)], word_hashes(pa.array([lang or " "])))
        found = (known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("uint8") & 1).astype(bool)
        at = np.flatnonzero(found[:-1] & found[1:] & (pieces[:-m] == pieces[m:]))
    if not len(at):
        return None
    keys = [f"w{i}" for i in range(m)]
    counted = pa.table({f"w{i}": codes[at + i] for i in range(m + 1)}).group_by([*keys, f"w{m}"], use_threads=False).aggregate([([], "count_all")])
    following = counted.column(f"w{m}").combine_chunks()
    prefix = _joined([names.take(counted.column(key).combine_chunks()) for key in keys], len(following))
    mixed = mix_words([hashes[counted.column(key).to_numpy()] for key in keys], np.zeros(len(following), "uint64"))
    split = pc.is_in(prefix, pa.array(wide, "string")).to_numpy(zero_copy_only=False)
    mixed[split] += hashes[following.to_numpy()[split]] % np.uint64(CELLS)
    entries = pa.table({"bundle": (mixed % np.uint64(bundles)).astype("int32"), "prefix": prefix, "next": names.take(following), "n": counted.column("count_all")})
    stripes = entries.group_by(["bundle", "prefix"], use_threads=False).aggregate([("next", "list"), ("n", "list")]).sort_by("bundle").combine_chunks()
    held, starts = np.unique(stripes.column("bundle").to_numpy(), return_index=True)
    columns = [stripes.column(name).combine_chunks() for name in ("prefix", "next_list", "n_list")]
    packed = pa.ListArray.from_arrays(pa.array([*starts, stripes.num_rows], "int32"), pa.StructArray.from_arrays(columns, ["prefix", "next", "n"]))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(held), "string"), pa.array(held), packed], names=["lang", "bundle", "stripes"])


def _joined(words: list[pa.StringArray], rows: int) -> pa.StringArray:
    """Phrases of the given first, second, ... words; empty ones if there are none."""
    if len(words) < 2:
        return words[0] if words else pa.array([""] * rows, "string")
    return pc.binary_join_element_wise(*words, " ")


def merged_stripes(
    docs: DataFrame, slice_bytes: int, prefix_words: int, known: np.ndarray | None = None, wide: set[tuple[str, str]] = frozenset()
) -> DataFrame:
    """The stripes of all texts merged: ``lang``, ``prefix``, ``next`` and ``n``. ``wide`` has languages and phrases.

    Stripes travel in bundles, several for each shuffle partition; their
    entries are summed where a bundle arrives.
    """
    table = docs.sparkSession.sparkContext.broadcast(known)
    bundles = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in slices(batches, slice_bytes):
            made = slice_stripes(lang, data, bundles, prefix_words, table.value, [phrase for of, phrase in wide if of == lang])
            if made is not None:
                yield made

    stripes = docs.mapInArrow(count, "lang string, bundle int, stripes array<struct<prefix:string,next:array<string>,n:array<long>>>")
    stripes = stripes.repartition("lang", "bundle").select("lang", "bundle", F.inline("stripes"))
    entries = stripes.select("lang", "bundle", "prefix", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    return entries.groupBy("lang", "bundle", "prefix", F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("n")).drop("bundle")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits of all ``phrases`` (lang, phrase), all of as many words, as bytes; FILTER_BITS fixes its size, whatever their number."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = [word_hashes(pa.array(column, "string")) for column in zip(*(phrase.split(" ") for phrase in batch.column("phrase").to_pylist()))]
                slots = phrase_slots(words, word_hashes(pc.if_else(pc.equal(batch.column("lang"), ""), " ", batch.column("lang"))))
                yield pa.RecordBatch.from_arrays([pa.array((slots >> 6).astype("int64")), pa.array((slots & 63).astype("int32"))], names=["place", "bit"])

    marks = phrases.select("lang", "phrase").mapInArrow(mark, "place long, bit int")
    held = marks.groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()  # 2 ** (FILTER_BITS - 6) rows at most
    table = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    table[held.column("place").to_numpy()] = held.column("bits").to_numpy()
    return table.view("uint8")


def frequent_phrases(docs: DataFrame, least: int, longest: int, slice_bytes: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and the number of words per language.

    The first has ``lang``, ``phrase``, ``words`` (their number), ``prefix`` and ``n``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce("lang", F.lit(LANGUAGE_UNKNOWN)).alias("lang"), whole_text().alias("text"))

    # All words are the stripe of the empty prefix; it is always cut.
    langs = [row["lang"] for row in texts.select("lang").distinct().collect()]
    words = write_scratch(spark, merged_stripes(texts, slice_bytes, 0, wide={(lang, "") for lang in langs}), "phrase-words")
    sizes = write_scratch(spark, words.groupBy("lang").agg(F.sum("n").alias("total")), "phrase-sizes")
    share = (sizes.agg(F.sum("total")).first()[0] or 0) // WIDE_SHARE
    found = [words.where(F.col("n") >= least).select("lang", F.col("next").alias("phrase"), F.lit(1).alias("words"), "prefix", "n")]
    for m in range(1, longest):
        # Fewer than WIDE_SHARE phrases of one length can hold that share of all words.
        wide = {(row["lang"], row["phrase"]) for row in found[-1].where(F.col("n") > share).collect()}
        longer = merged_stripes(texts, slice_bytes, m, bit_table(found[-1]), wide).where(F.col("n") >= least)
        longer = longer.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.lit(m + 1).alias("words"), "prefix", "n")
        found.append(write_scratch(spark, longer, f"phrases-{m + 1}"))
    return reduce(DataFrame.unionByName, found), sizes


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed what their parts would give by chance.

    Whole texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and
    line ends, and these into words at spaces and tabs; phrases lie within a
    piece. A candidate has two to ``longest`` words and occurs ``a`` times, at
    least ``least``. Cut after its first words into parts with ``l`` and ``r``
    occurrences it scores floor(1000 * a * n / (l * r)), n being all words of
    the language; the lowest cut counts, the first of equal ones. Candidates
    found only inside one longer candidate are dropped.

    Null texts count as empty, null languages as ``und``; rows count one by one
    even if they repeat a doc_id. Equal scores are ordered by ``a``, then phrase.
    """
    found, sizes = frequent_phrases(docs, least, longest, slice_bytes)
    candidates = found.where("words > 1")

    # The greatest count among the phrases one word longer: those of its own stripe, and those where it follows a word.
    inner = F.array("prefix", F.expr("substring(phrase, locate(' ', phrase) + 1)"))
    widest = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    widest = widest.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = candidates.join(widest, ["lang", "phrase"], "left").where("longer is null or longer < n")

    cuts = free.select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), F.split("phrase", " ").alias("parts")
    ).select("lang", "phrase", "a", "k", F.expr("array_join(slice(parts, 1, k), ' ')").alias("first"), F.expr("array_join(slice(parts, k + 1, size(parts)), ' ')").alias("rest"))
    counts = found.select("lang", "phrase", "n")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = "cast(a as decimal(20,0)) * cast(total as decimal(15,0)) * 1000 div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = cuts.join(sizes, "lang").withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # First the best of each of many parts, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = ranked.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
