"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Two sets that are
similar enough must share a word among their first few, so lines meet through
those prefixes only. Their lengths, the place of the shared word and bit
signatures rule out most of the rest before the sets are compared. Of two similar
lines the later goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches, whole_text
from comeback.sources.store import write_scratch

BUCKET_BITS, REST_BITS = 20, 12  # of a word's 32-bit hash
COUNT_BUCKETS = 1 << BUCKET_BITS
MARKS = 1 << 22
MAP_BITS = 1 << 15  # of one bitmap in Spark
HASH_SEED = 42
CELL_ENTRIES = 1 << 19
PAIRS_AT_ONCE = 1 << 19
LINE_SCHEMA = "doc_id long, place long, line int, set_key long, tokens binary"
LAST = (1 << 63) - 1  # the place of documents without an id: after all others

# One set's entry under one word of its prefix.
ENTRY = np.dtype([("token", "<u4"), ("size", "<u4"), ("at", "<u4"), ("line", "<i4"), ("place", "<i8"), ("key", "<i8"), ("bits", "<u8", 4)])
# A signature has a bit for the parity of each class of words. Sets over these sizes need 128 and 256 bits
# to be told apart; folding a wider signature gives the narrower one.
TWO_WORDS, FOUR_WORDS = 80, 200


def _contents(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts or binaries without nulls, and where each value starts, with the end of the last."""
    if not len(column):
        return np.empty(0, "uint8"), np.zeros(1, "int64")
    _, places, data = column.buffers()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    ends = np.frombuffer(places, "<i8" if large else "<i4")[column.offset : column.offset + len(column) + 1].astype("int64")
    held = np.frombuffer(data, "uint8") if data else np.empty(0, "uint8")
    return held[ends[0] : ends[-1]], ends - ends[0]


def _words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word in ``lines``: its line and its place among the distinct words; the 64-bit hashes of those."""
    split = pc.ascii_split_whitespace(lines)
    words = split.flatten().dictionary_encode()
    data, ends = _contents(words.dictionary)
    data, ends = data.tobytes(), ends.tolist()
    hashes = np.array([xxhash.xxh64_intdigest(data[start:end], HASH_SEED) for start, end in zip(ends, ends[1:])], "uint64")
    line, word = np.repeat(np.arange(len(lines)), np.diff(split.offsets.to_numpy())), words.indices.to_numpy()
    empty = np.flatnonzero(np.diff(ends) == 0)
    if len(empty):  # white space at an end of the line
        real = word != empty[0]
        line, word = line[real], word[real]
    return line, word, hashes


def word_counts(lines: DataFrame) -> np.ndarray:
    """How many line sets hold the words of each hash bucket; COUNT_BUCKETS numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNT_BUCKETS, "int64")
        for batch in batches:
            held += np.bincount(_tokens(batch.column("tokens"))[0] & (COUNT_BUCKETS - 1), minlength=COUNT_BUCKETS)
        yield _sparse(held)

    return _dense(lines.select("tokens").mapInArrow(count, "cell long, n long"), COUNT_BUCKETS)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Two rows: the word buckets from rare to common, and each bucket's place in that order."""
    order = np.argsort(counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return np.stack([order, rank]).astype("int32")


def _sparse(held: np.ndarray) -> pa.RecordBatch:
    found = np.flatnonzero(held)
    return pa.RecordBatch.from_arrays([pa.array(found, "int64"), pa.array(held[found], "int64")], names=["cell", "n"])


def _dense(cells: DataFrame, size: int) -> np.ndarray:
    """Sum ``n`` by ``cell`` into an array of ``size`` numbers."""
    counts, found = np.zeros(size, "int64"), cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def line_sets(docs: DataFrame) -> DataFrame:
    """Every line with words: its number in the text, its set's key and its words' 32-bit hashes."""
    bound_batches(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.split_pattern(batch.column("text"), "\n")
            per_text = np.diff(texts.offsets.to_numpy())
            line, word, hashes = _words(texts.flatten())
            if not len(line):
                continue
            words = np.sort(line << 32 | word)
            words = words[np.concatenate([[True], words[1:] != words[:-1]])]
            line, hashes = words >> 32, hashes[words & 0xFFFFFFFF]
            starts = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
            owner = np.repeat(np.arange(len(per_text)), per_text)[line[starts]]
            number = line[starts] - (np.cumsum(per_text) - per_text)[owner]
            ends = np.append(starts[1:], len(line)) * 4
            tokens = pa.py_buffer((hashes >> np.uint64(32)).astype("<u4").tobytes())
            offsets = pa.py_buffer(np.append(0, ends).astype("int32").tobytes())
            columns = [
                batch.column("doc_id").take(pa.array(owner)),
                batch.column("place").take(pa.array(owner)),
                pa.array(number, "int32"),
                pa.array(np.add.reduceat(hashes, starts).view("int64")),
                pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, tokens]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "line", "set_key", "tokens"])

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(LAST)).alias("place"), whole_text().alias("text"))
    return texts.mapInArrow(split, LINE_SCHEMA)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a column of sets, and each set's size."""
    data, ends = _contents(column)
    return data.view("<u4"), np.diff(ends) // 4


def prefix_entries(batch: pa.RecordBatch, least: float, rare: np.ndarray) -> np.ndarray:
    """An ENTRY for each word in the prefix of each different set of the batch, under the set's first line there.

    ``rare`` is what ``rarity`` gives; the prefix has the set's rarest words.
    """
    place, line, key = (batch.column(name).to_numpy() for name in ("place", "line", "set_key"))
    order = np.lexsort((line, place, key))
    first = np.sort(order[np.concatenate([[True], key[order][1:] != key[order][:-1]])])
    place, line, key = place[first], line[first], key[first]
    tokens, size = _tokens(batch.column("tokens").take(pa.array(first)))
    starts = np.cumsum(size) - size
    bit, part = np.uint64(1) << (tokens & 63).astype("uint64"), tokens >> 6 & 3
    bits = np.stack([np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), starts) for i in range(4)], axis=1)
    for width, largest in ((2, FOUR_WORDS), (1, TWO_WORDS)):
        short = size <= largest
        bits[short, :width] ^= bits[short, width : 2 * width]
        bits[short, width:] = 0
    length = size - np.ceil(least * size - 1e-9).astype("int64") + 1
    owner = np.repeat(np.arange(len(size)), length)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    # Set, bucket's rarity and the rest of the hash in one number: one sort orders the words of all sets.
    order, rank = rare
    ranked = np.repeat(np.arange(len(size)), size) << 32 | rank[tokens & (COUNT_BUCKETS - 1)].astype("int64") << REST_BITS | tokens >> BUCKET_BITS
    chosen = np.sort(ranked)[starts[owner] + at]
    entries = np.empty(len(owner), ENTRY)
    entries["token"] = (chosen & (1 << REST_BITS) - 1) << BUCKET_BITS | order[chosen >> REST_BITS & (COUNT_BUCKETS - 1)]
    entries["at"] = at
    for name, values in (("size", size), ("line", line), ("place", place), ("key", key), ("bits", bits)):
        entries[name] = values[owner]
    return entries


def close_sets(entries: np.ndarray, least: float, open_keys: np.ndarray | None) -> np.ndarray:
    """Pairs (earlier key, later key, whether the later has more) that the filters allow among ``entries``.

    Without ``open_keys``, each later set gets its closest earlier one by
    signature; with them, the marked later sets get all.
    """
    entries = entries[np.lexsort((entries["line"], entries["place"], entries["key"], entries["size"], entries["token"]))]
    same = (entries["token"][1:] == entries["token"][:-1]) & (entries["key"][1:] == entries["key"][:-1])
    entries = entries[np.concatenate([[True], ~same])]
    token, size, at, line, place, key, bits = (np.ascontiguousarray(entries[name]) for name in ENTRY.names)
    size, at = size.astype("int64"), at.astype("int64")
    halves = bits[:, :2] ^ bits[:, 2:]
    folded = halves[:, 0] ^ halves[:, 1]
    group = token.astype("int64") << 31
    # By length: partners of a set are at most 1 / least times as long.
    partners = np.searchsorted(group + size, group + np.floor(size / least + 1e-9).astype("int64"), "right") - np.arange(len(size)) - 1
    ends, found, start = np.cumsum(partners), [np.empty((0, 6), "int64")], 0
    while start < len(size):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - partners[start] + PAIRS_AT_ONCE, "right")))
        n = partners[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        start = stop
        both = size[a] + size[b]
        most = (1 - least) / (1 + least) * both + 1e-9
        apart = np.bitwise_count(folded[a] ^ folded[b]).astype("int64")
        for shortest, wide in ((0, None), (TWO_WORDS, halves), (FOUR_WORDS, bits)):
            if wide is not None:
                long = np.flatnonzero(size[a] > shortest)  # the first of a pair is the shorter
                apart[long] = np.bitwise_count(wide[a[long]] ^ wide[b[long]]).sum(axis=1)
            fits = apart <= most
            a, b, both, most, apart = a[fits], b[fits], both[fits], most[fits], apart[fits]
        fits = np.minimum(size[a] - at[a], size[b] - at[b]) >= least / (1 + least) * both - 1e-9
        a, b, apart = a[fits], b[fits], apart[fits]
        turned = (place[a] > place[b]) | (place[a] == place[b]) & (line[a] > line[b])
        a, b = np.where(turned, b, a), np.where(turned, a, b)
        if open_keys is not None:
            wanted = open_keys[key[b] & (MARKS - 1)]
            a, b, apart = a[wanted], b[wanted], apart[wanted]
        found.append(_closest(np.stack([key[a], key[b], apart, place[a], line[a], np.zeros_like(a)], axis=1), open_keys is None))
    return _closest(np.concatenate(found), open_keys is None)[:, [0, 1, 5]]


def _closest(pairs: np.ndarray, only: bool) -> np.ndarray:
    """With ``only``, the closest (then first) earlier set of each later one; the last column tells if there are more."""
    if not only or not len(pairs):
        return pairs
    pairs = pairs[np.lexsort((pairs[:, 4], pairs[:, 3], pairs[:, 2], pairs[:, 1]))]
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:, 1] != pairs[:-1, 1]]))
    best = pairs[starts]
    others = np.maximum.reduceat((pairs[:, 0] != np.repeat(best[:, 0], np.diff(np.append(starts, len(pairs))))) | (pairs[:, 5] > 0), starts)
    best[:, 5] = others
    return best


def _candidates(lines: DataFrame, least: float, rare: np.ndarray, words: int, open_keys: np.ndarray | None = None) -> DataFrame:
    """Pairs of set keys that the filters allow, as ``earlier``, ``later`` and ``more`` (see ``close_sets``).

    Words are dealt to cells of about CELL_ENTRIES / 4 entries. A cell that a
    very common word overfills is cut into blocks by set, and each two blocks
    meet in a task of their own.
    """
    cells = 1 + 4 * int(words * (1 - least)) // CELL_ENTRIES
    open_tokens = None if open_keys is None else _open_tokens(lines, least, rare, open_keys)

    def entries_of(batch: pa.RecordBatch) -> np.ndarray:
        entries = prefix_entries(batch, least, rare)
        return entries if open_tokens is None else entries[open_tokens[entries["token"] & (MARKS - 1)]]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(cells, "int64")
        for batch in batches:
            if batch.num_rows:
                held += np.bincount(entries_of(batch)["token"] % cells, minlength=cells)
        yield _sparse(held)

    blocks = -(-_dense(lines.mapInArrow(load, "cell long, n long"), cells) // CELL_ENTRIES)
    blocks = np.where(blocks > 1, blocks + 1, 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = entries_of(batch) if batch.num_rows else np.empty(0, ENTRY)
            cell = entries["token"].astype("int64") % cells
            own, count = entries["key"] % blocks[cell], np.maximum(blocks[cell] - 1, 1)
            row = np.repeat(np.arange(len(cell)), count)
            other = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            cell, own = cell[row], own[row]
            other = np.where(blocks[cell] > 1, other + (other >= own), own)  # every block but its own
            low, high = np.minimum(own, other), np.maximum(own, other)
            order = np.lexsort((high, low, cell))
            entries, dealt = entries[row[order]], np.stack([cell, low, high], axis=1)[order]
            starts = np.flatnonzero(np.concatenate([[True], (dealt[1:] != dealt[:-1]).any(axis=1)])) if len(dealt) else []
            packed = [_pack(part) for part in np.split(entries, starts[1:])] if len(starts) else []
            columns = [pa.array(dealt[starts, i] if len(starts) else [], "int64") for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, "binary")], names=["cell", "low", "high", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> pa.RecordBatch:
            found = close_sets(np.concatenate(held), least, open_keys)
            columns = [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(found[:, 2] > 0)]
            return pa.RecordBatch.from_arrays(columns, names=["earlier", "later", "more"])

        held, current = [], None
        for batch in batches:
            for *task, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if task != current and held:
                    yield pairs()
                    held = []
                current = task
                held.append(_unpack(packed))
        if held:
            yield pairs()

    dealt = lines.mapInArrow(deal, "cell long, low long, high long, entries binary")
    met = dealt.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    pairs = met.mapInArrow(meet, "earlier long, later long, more boolean")
    return pairs.groupBy("earlier", "later").agg(F.max("more").alias("more"))


def _pack(entries: np.ndarray) -> bytes:
    """Entries column by column, which compresses better than row by row."""
    return b"".join(entries[name].T.tobytes() for name in ENTRY.names)


def _unpack(packed: bytes) -> np.ndarray:
    entries, at = np.empty(len(packed) // ENTRY.itemsize, ENTRY), 0
    for name in ENTRY.names:
        if name == "bits":
            entries[name] = np.frombuffer(packed, "<u8", offset=at).reshape(4, -1).T
        else:
            entries[name] = np.frombuffer(packed, ENTRY[name], len(entries), at)
            at += len(entries) * ENTRY[name].itemsize
    return entries


def _open_tokens(lines: DataFrame, least: float, rare: np.ndarray, open_keys: np.ndarray) -> np.ndarray:
    """Marks of the words in the prefixes of the marked sets."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(MARKS, bool)
        for batch in batches:
            chosen = batch.filter(pa.array(open_keys[batch.column("set_key").to_numpy() & (MARKS - 1)]))
            if chosen.num_rows:
                held[prefix_entries(chosen, least, rare)["token"] & (MARKS - 1)] = True
        maps = np.packbits(held.reshape(-1, MAP_BITS), axis=1, bitorder="little")
        used = np.flatnonzero(maps.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, "int64"), pa.array([maps[i].tobytes() for i in used], "binary")], names=["part", "marks"])

    maps = lines.mapInArrow(mark, "part long, marks binary")
    return _marks(maps.groupBy("part").agg(F.bitmap_or_agg("marks").alias("marks")))


def _marks(maps: DataFrame) -> np.ndarray:
    """MARKS booleans from bitmaps of MAP_BITS bits each."""
    held = np.zeros((MARKS // MAP_BITS, MAP_BITS), bool)
    for row in maps.collect():  # at most MARKS / MAP_BITS rows
        held[row.part] = np.unpackbits(np.frombuffer(row.marks, "uint8"), bitorder="little")
    return held.ravel()


def _similar(lines: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Keys of the ``later`` sets whose Jaccard similarity with an earlier one is at least ``least``."""
    needed = pairs.select(F.explode(F.array("earlier", "later")).alias("set_key")).distinct()
    sets = lines.select("set_key", "tokens").join(needed, "set_key").groupBy("set_key").agg(F.first("tokens").alias("tokens"))
    sets = write_scratch(lines.sparkSession, sets, "compared-line-sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (one, one_size), (other, other_size) = _tokens(batch.column("earlier_tokens")), _tokens(batch.column("later_tokens"))
            pair = np.arange(batch.num_rows, dtype="int64") << 32
            words = np.sort(np.concatenate([np.repeat(pair, one_size) | one, np.repeat(pair, other_size) | other]))
            common = np.bincount(words[1:][words[1:] == words[:-1]] >> 32, minlength=batch.num_rows)
            near = common >= least * (one_size + other_size - common) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column("later").filter(pa.array(near))], names=["set_key"])

    one = sets.select(F.col("set_key").alias("earlier"), F.col("tokens").alias("earlier_tokens"))
    other = sets.select(F.col("set_key").alias("later"), F.col("tokens").alias("later_tokens"))
    compared = pairs.join(one, "earlier").join(other, "later").select("later", "earlier_tokens", "later_tokens")
    return compared.mapInArrow(verify, "set_key long").distinct()


def repeated_lines(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_lines`` (lines with words) and ``removed``, the numbers of the lines that repeat an earlier one.

    Lines are compared by the Jaccard similarity of their sets of words, across
    and within documents, in the order of doc_id (null last) and line. A line
    goes if any earlier line, itself kept or not, is similar enough. Lines
    without words stay and aren't counted; documents without any, null texts
    included, are in the result with none. Rows that repeat a doc_id share one
    result. Words are told apart by 32 bits of their hash.
    """
    spark, least = docs.sparkSession, least_similarity
    lines = write_scratch(spark, line_sets(docs), "line-sets")
    counts = word_counts(lines)
    rare, words = rarity(counts), int(counts.sum())

    # Most repeats resemble their closest candidate; only the others are held against all.
    pairs = write_scratch(spark, _candidates(lines, least, rare, words), "line-pairs")
    similar = write_scratch(spark, _similar(lines, pairs, least), "similar-lines")
    undecided = pairs.where("more").select(F.col("later").alias("set_key")).distinct().join(similar, "set_key", "left_anti")
    mark = F.col("set_key").bitwiseAND(F.lit(MARKS - 1))
    maps = undecided.groupBy(F.floor(mark / MAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.pmod(mark, F.lit(MAP_BITS))).alias("marks"))
    open_keys = _marks(maps)
    if open_keys.any():
        rest = write_scratch(spark, _candidates(lines, least, rare, words, open_keys), "more-line-pairs")
        similar = similar.union(_similar(lines, rest, least)).distinct()

    place = F.struct("place", "line")
    firsts = lines.groupBy("set_key").agg(F.min(place).alias("first")).join(similar.withColumn("similar", F.lit(True)), "set_key", "left")
    # Written, so that the join below can split a very common line over several tasks.
    judged = write_scratch(spark, firsts, "first-lines")
    gone = F.col("similar").isNotNull() | (place != F.col("first"))
    found = lines.select("doc_id", "place", "line", "set_key").join(judged, "set_key").groupBy("doc_id").agg(
        F.size(F.collect_set("line")).alias("n_lines"), F.array_sort(F.collect_set(F.when(gone, F.col("line")))).alias("removed")
    )
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    return ids.join(found, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the ``removed`` lines of ``repeated`` taken out of their text; columns stay as they are."""
    gone = repeated.where(F.size("removed") > 0).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed")).dropDuplicates(["_id"])
    kept = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("_removed", number))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("text", text).select(*docs.columns)
