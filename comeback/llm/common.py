"""What the text operators share: tables, work folders, word splitting, Arrow batches."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.session import CHECKPOINT_CONF, storage_root
from comeback.sources.readers import table_path

# The six ASCII white-space characters; a word is a longest run of anything else.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 16 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, so that a run of very long texts still fits a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there: its lineage ends here."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(df.sparkSession.conf.get(CHECKPOINT_CONF, None) or f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    It is read once by the driver program and travels with the tasks, so
    executors need no such folder.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
