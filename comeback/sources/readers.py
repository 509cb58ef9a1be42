"""Readers for the input tables, always under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``tables_dir`` as Parquet, schema declared."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_log")


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def read_customer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_labels")


def read_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def read_run_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_predictions")


def read_csv_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export with a header, one row per data line, typed as table ``name`` declares.

    Beside the table's columns each row carries its original text in ``line``
    and, in ``misfit``, whether a field doesn't fit its type or the number of
    fields is wrong; such fields are null. Empty fields are null as well. A
    record is one line: line breaks inside quotes are not supported, and a line
    equal to the header is a header. Lines are dealt anew after reading, since a
    gzip file cannot be split and would otherwise stay in one task.
    """
    columns = SCHEMAS[name].fieldNames()
    header = ",".join(columns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name]) + ", _misfit string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit", "dateFormat": "yyyy-MM-dd", "escape": '"'}
    lines = spark.read.text(path).where(F.col("value") != header).hint("rebalance")
    parsed = lines.select(F.col("value").alias("line"), F.from_csv("value", schema, options).alias("_row"))
    return parsed.select(*[f"_row.{c}" for c in columns], F.col("_row._misfit").isNotNull().alias("misfit"), "line")
