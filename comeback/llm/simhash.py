"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint's 64 bits are cut into ``max_distance`` + 1 segments arranged in a
ring. If two fingerprints differ in at most ``max_distance`` bits, some segment
starts a chain of which every prefix stays within its proportional share of the
budget: its first segment is equal, the first two differ in one bit at most, and
so on. The equal segment and an equal half of its successor form the join key;
the rest of the chain prunes candidates before the full bit distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches, whole_text
from comeback.llm.components import blocks_by_key, connected_components, local_roots
from comeback.sources.store import write_scratch

BITS = 64
HASH_SEED = 42
# Bits of each byte value, lowest first, for the eight bytes of a hash.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little").astype("int64")
_BYTE_PLACES = np.arange(8, dtype="uint16") * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if over half its shingles' hashes have it."""
    words = text.lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in zip(*runs)], "<u8")
    seen = np.bincount((hashes.view("uint8").reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; null texts give zero."""
    bound_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], "uint64")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("int64"))], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node``s whose ``fingerprint``s differ in ``max_distance`` bits or fewer.

    ``prints`` has one row per distinct fingerprint. Of the pairs within a block
    only a spanning set of links is returned: what is connected stays connected.
    """
    count = max_distance + 1
    edges = [round(i * BITS / count) for i in range(2 * count + 1)]
    keys = []
    for i in range(count):
        first, second = edges[i + 1] - edges[i], edges[i + 2] - edges[i + 1] if count > 1 else 0
        turned = f"(shiftrightunsigned(fingerprint, {edges[i]}) | {f'shiftleft(fingerprint, {BITS - edges[i]})' if i else '0L'})"
        half = second // 2
        for low, width in ((first, half), (first + half, second - half)) if second else ((first, 0),):
            parts = f"{turned} & {_mask(first)}L, shiftrightunsigned({turned}, {low}) & {_mask(width)}L" if width else turned
            keys.append(f"struct({i} AS start, xxhash64({i}, {low}, {parts}) AS key)")
    keyed = prints.select("node", "fingerprint", F.explode(F.expr(f"array({', '.join(keys)})")).alias("chain")).select(
        "node", "fingerprint", "chain.start", "chain.key"
    )
    blocks = blocks_by_key(keyed, "key", F.struct("node", "fingerprint", "start"), F.xxhash64("node"))
    budgets = [(length * max_distance) // count for length in range(1, count + 1)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.to_pylist():
                members = row["left"] + row["right"]
                cut = len(row["left"])
                node = np.array([m["node"] for m in members])
                start = edges[members[0]["start"]]
                bits = np.array([m["fingerprint"] for m in members], "int64").view("uint64")
                bits = bits >> np.uint64(start) | bits << np.uint64((BITS - start) % BITS) if start else bits
                if row["cross"]:
                    a, b = (x.ravel() for x in np.indices((cut, len(members) - cut)))
                    b = b + cut
                else:
                    a, b = np.triu_indices(len(members), 1)
                differ = bits[a] ^ bits[b]
                for length, budget in enumerate(budgets, 1):
                    width = edges[members[0]["start"] + length] - start
                    near = np.bitwise_count(differ & np.uint64((1 << width) - 1)) <= budget
                    a, b, differ = a[near], b[near], differ[near]
                if len(a):
                    roots = local_roots(len(members), a, b)
                    joined = np.flatnonzero(roots != np.arange(len(members)))
                    found += zip(node[joined].tolist(), node[roots[joined]].tolist())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, "int64") for x in zip(*found)], names=["a", "b"])

    return blocks.mapInArrow(link, "a long, b long")


def _mask(width: int) -> int:
    return (1 << width) - 1


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in ``max_distance`` bits
    or fewer; ``component_id`` is the smallest doc_id reachable over links.
    Texts without words, null ones included, have fingerprint zero and are
    linked like any other. Repeated rows give repeated results. A document
    with a null doc_id gets the component of the ids its fingerprint reaches,
    null if there are none.
    """
    spark = docs.sparkSession
    prints = write_scratch(spark, fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = close_fingerprints(classes.where("node is not null"), max_distance)
    components = connected_components(links)
    named = classes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
