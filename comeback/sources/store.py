"""Stored tables under the shared storage folder.

* Feature tables are written to a fresh folder per build; a build becomes
  visible only when its catalog entry (one JSON line, appended with Spark) is
  committed after the data. A run stopped midway leaves a folder with no entry,
  which is never read.
* Per-run result tables (confusion matrices, reports, run metrics) are
  partitioned by ``run_id`` and written with dynamic partition overwrite, so
  writing a run again replaces that run's rows and nothing else; a failed write
  leaves earlier partitions intact because Spark only moves partitions into
  place when the job commits.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.session import storage_root

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_key", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("vocabulary", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


# Part of the key of stored results and stream progress. Raise it when what is
# stored changes, so that older state is neither resumed nor reused.
STORED_FORMAT = 5


def input_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file of the table at ``path`` is added, removed or replaced."""
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    state = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{state[0]}:{state[1]}"


# Writes into shared tables (appends and partition replacements) from several
# threads of one application are serialised; they would otherwise share the
# output committer's temporary folder.
SHARED_WRITE_LOCK = threading.RLock()

# Everything the library stores lives under this folder of the shared folder.
NAMESPACE = "comeback"


def store_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder ``name`` for stored tables: under ``root`` if given, else the shared folder."""
    return f"{(root or storage_root(spark)).rstrip('/')}/{NAMESPACE}/{name}"


def params_key(params: dict) -> str:
    """A stable key for a parameter set (input location included by the caller)."""
    text = json.dumps({**params, "stored_format": STORED_FORMAT}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def latest_committed(spark: SparkSession, catalog_dir: str, table_key: str):
    """The newest committed catalog entry for ``table_key``, or None."""
    try:
        entries = spark.read.schema(CATALOG_SCHEMA).json(catalog_dir)
    except AnalysisException:
        return None
    rows = (
        entries.where(F.col("table_key") == table_key)
        .orderBy(F.col("committed_at").desc(), F.col("path").desc())
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def commit_build(spark: SparkSession, catalog_dir: str, table_key: str, params: dict, path: str, vocabulary: dict) -> None:
    """Append the catalog entry that makes a finished build visible."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    row = [(table_key, json.dumps(params, sort_keys=True, default=str), path, json.dumps(vocabulary), now)]
    with SHARED_WRITE_LOCK:
        spark.createDataFrame(row, CATALOG_SCHEMA).coalesce(1).write.mode("append").json(catalog_dir)


def write_scratch(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, cutting its lineage.

    Used where a result feeds several actions (evaluation, storage, training
    passes): each then replays a Parquet scan instead of the plan that made it,
    and the written table survives the loss of an executor.
    """
    path = f"{store_folder(spark, 'work', root)}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_build_path(folder: str, table_key: str) -> str:
    return f"{folder}/{table_key}/build-{uuid.uuid4().hex}"


def replace_partitions(df: DataFrame, path: str, partition_col: str = "run_id") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    with SHARED_WRITE_LOCK:
        (
            df.repartition(partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by ``replace_partitions`` back with its columns in order; run ids stay strings."""
    found = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "run_id" else f.dataType) for f in found])
    return spark.read.schema(schema).parquet(path).select(*columns)
