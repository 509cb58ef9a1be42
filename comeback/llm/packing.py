"""Packing documents into training sequences of several lengths.

Documents are routed to context-size tiers (powers of two). Each tier's windows
are packed from the longest down, the gap a document leaves in its window is
filled from shorter tiers, and the finished windows are dealt to step groups
that hold equally many tokens each.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches, whole_text
from comeback.llm.tokens import encoder

TIERS = (256, 512, 1024, 2048)
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)


class Piece(NamedTuple):
    """A run of one document's tokens; pieces compare by length first."""

    length: int
    order: int
    start: int
    doc: tuple[int | None, bytes]


class Packer:
    """Packs a stream of documents into windows that are exactly full.

    Only the documents of the current pool are held. When a pool has too few
    short documents to fill a window, its pieces wait for the next pool.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.pool: list[Piece] = []
        self.tokens = 0
        self.order = itertools.count()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        piece = Piece(len(ids) // 4, next(self.order), 0, (doc_id, ids))
        self.pool.append(piece)
        self.tokens += piece.length

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Yield (window size, its pieces) and empty the pool but for what cannot fill a window.

        With ``last``, everything goes: only the final window may be partly
        empty, and then it holds less than the smallest tier.
        """
        pool, largest = sorted(self.pool), self.tiers[-1]
        waiting: list[Piece] = []
        while pool:
            piece = pool.pop()
            while piece.length >= largest:
                head, piece = self._cut(piece, largest)
                yield largest, [head]
            if not piece.length:
                continue
            size = next(tier for tier in self.tiers if tier >= piece.length)
            window, gap = [piece], size - piece.length
            while gap and pool:
                fits = bisect_right(pool, gap, key=lambda p: p.length)
                if fits:  # the longest that fits stays whole
                    filler = pool.pop(fits - 1)
                else:  # else the shortest is cut
                    filler, rest = self._cut(pool.pop(0), gap)
                    insort(pool, rest)
                window.append(filler)
                gap -= filler.length
            if gap:
                waiting = window
            else:
                yield size, window
        if last:
            yield from self._close(waiting)
            waiting = []
        self.pool, self.tokens = waiting, sum(p.length for p in waiting)

    def _close(self, pieces: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Lay the remaining pieces end to end over ever smaller windows."""
        left = sum(p.length for p in pieces)
        while left:
            size = next((tier for tier in reversed(self.tiers) if tier <= left), None)
            window, room = [], size or left
            while room:
                piece = pieces.pop(0)
                if piece.length > room:
                    piece, rest = self._cut(piece, room)
                    pieces.insert(0, rest)
                window.append(piece)
                room -= piece.length
            yield size or self.tiers[-1], window
            left -= size or left

    def _cut(self, piece: Piece, length: int) -> tuple[Piece, Piece]:
        rest = Piece(piece.length - length, next(self.order), piece.start + length, piece.doc)
        return Piece(length, piece.order, piece.start, piece.doc), rest


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    pool_tokens: int = 1 << 19,
    step_tokens: int = 1 << 15,
) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack all tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``window`` (the
    size that the sequence fills or is padded to) and ``step_id``. A step group
    has windows of one size and ``step_tokens`` tokens; the last group of each
    size in a partition may have fewer.

    Each token lies in exactly one piece. Every partition packs its own
    documents, without a shuffle, and pads one sequence at most. Null texts
    count as empty (the end id alone); rows that repeat a doc_id are packed as
    documents of their own; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, packer = encoder(tokenizer).encode, Packer(tiers)
        base = TaskContext.get().partitionId() << 33
        sequences, filled, end = itertools.count(base), defaultdict(int), np.array([end_id], "<u4").tobytes()
        steps: dict[tuple[int, int], int] = {}

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            found = []
            for size, window in packer.windows(last):
                group = (size, filled[size] // step_tokens)
                filled[size] += size
                sequence, step, offset = next(sequences), steps.setdefault(group, base + len(steps)), 0
                for piece in window:
                    doc_id, ids = piece.doc
                    part = ids[4 * piece.start : 4 * (piece.start + piece.length)]
                    found.append((doc_id, piece.start, piece.length, part, len(ids) // 4, sequence, offset, size, step))
                    offset += piece.length
            if found:
                kinds = ["int64", "int64", "int64", "binary", "int64", "int64", "int64", "int32", "int64"]
                names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(batch.column("text").to_pylist())):
                packer.add(doc_id, ids + end)
                if packer.tokens >= pool_tokens:
                    yield from rows(last=False)
        yield from rows(last=True)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(pack, PIECE_SCHEMA)
