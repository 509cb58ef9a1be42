"""Token ids of a corpus as Parquet list columns that allow selective reads.

One row per document in ascending doc_id order: ``doc_id``, ``part`` (the file's
place in the order), ``part_start`` (ids of the file before the document),
``n_tokens`` and ``ids``. Token ids repeat, so their column is dictionary
encoded; the ascending number columns are delta encoded. Small pages with page
indexes let a reader that filters on ``doc_id`` skip the pages of all other
documents, and a reader of the number columns never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches, whole_text
from comeback.llm.tokens import encoder

NUMBER_COLUMNS = ("doc_id", "part_start", "n_tokens")
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 128 << 10,
) -> None:
    """Encode every whole text, append ``end_id`` to it and write the token files to ``path``.

    ``tokenizer`` is the tokenizer's JSON definition. Null texts count as
    empty; a document without tokens holds the end id alone. Rows that repeat a
    doc_id are kept beside each other, rows with a null doc_id come first.
    """
    bound_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, written = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [found + end for found in encode_texts(batch.column("text").to_pylist())]
            counts = np.array([len(found) // 4 for found in ids], "int64")
            ends = np.cumsum(counts)
            values = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), part, "int32")),
                    pa.array(written + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype("int32")), pa.array(values)),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            written += int(ends[-1]) if len(ends) else 0

    writer = (
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
    )
    for name in NUMBER_COLUMNS:  # without a dictionary, the writer's second version uses deltas
        writer = writer.option(f"parquet.enable.dictionary#{name}", "false")
    writer.parquet(path)


def read_tokens(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Documents of the token files with ``start``, the number of ids of all documents before them.

    ``where`` selects documents; a range or list of doc_id reaches the page
    indexes. Columns that the caller drops are not read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))  # a row per file
    chosen = files if where is None else files.where(where)
    return chosen.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids`` replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, offsets = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), ids.offsets.to_numpy() * 4
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, "int64")], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    bound_batches(tokens.sparkSession)
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
