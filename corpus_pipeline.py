"""Prepare a training corpus: clean, deduplicate, mix and pack a folder's documents.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns packed token sequences. Stages are
written as Parquet in between, so a lost executor or a stopped run costs one
stage at most.

Rows are documents of their own even if they repeat a doc_id or have none: a
stage tells them apart by a key that no two rows share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import exact_dedup, language, mixing, packing, simhash
from comeback.llm.common import read_documents, tokenizer_json
from comeback.sources.store import write_scratch


def drop_undetermined(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    rows, key = with_row_keys(docs)
    keyed = _by_key(rows, key)
    found = language.identify_languages(keyed, language.learn_languages(keyed, F.lit(True)))
    return _keep(rows, key, found.where(F.col("lang_pred") != language.UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    rows, key = with_row_keys(docs)
    return _keep(rows, key, exact_dedup.duplicate_groups(_by_key(rows, key)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are within 3 bits of each other."""
    rows, key = with_row_keys(docs)
    found = simhash.near_duplicates(_by_key(rows, key), shingle_words=3, max_distance=3)
    return _keep(rows, key, found.where(F.col("doc_id") == F.col("component_id")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source has its share of the words."""
    rows, key = with_row_keys(docs)
    copies = mixing.mix_sources(_by_key(rows, key)).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")))
    whole = rows.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("doc_id"))
    return whole.join(copies, "doc_id").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", drop_undetermined),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = write_scratch(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, in the order of the doc_ids, and the key's column name.

    Where all doc_ids are there and differ, they are the keys. Otherwise the rows
    are sorted by doc_id, those without one last, and numbered; they are stored
    with their numbers, so that every later read finds the same.
    """
    key = "row_key"
    while any(name.lower().startswith(key) for name in docs.columns):
        key = "_" + key
    found = docs.agg(F.count("*").alias("rows"), F.count_distinct(F.col("doc_id").cast("long")).alias("ids")).first()
    if found["rows"] == found["ids"]:
        return docs.withColumn(key, F.col("doc_id").cast("long")), key
    # Rows that are alike in all columns may change places; the last key only spreads them over tasks.
    order = [F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64(*docs.columns), F.monotonically_increasing_id()]
    placed = write_scratch(docs.sparkSession, docs.orderBy(*order).withColumn(key, F.monotonically_increasing_id()), "corpus-rows")
    # The upper bits of a place are its partition's number, the lower 33 count the partition's rows.
    part, starts, before = F.shiftright(key, 33), [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["count"]
    starts = docs.sparkSession.createDataFrame(starts, f"{key}_part long, {key}_before long")
    number = F.col(f"{key}_before") + F.col(key).bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col(f"{key}_part")).withColumn(key, number).select(*docs.columns, key), key


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The documents with their row's key as doc_id."""
    return rows.withColumn("doc_id", F.col(key)).drop(key)


def _keep(rows: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The documents whose key is a doc_id of ``kept``, all columns as they were."""
    keys = kept.select(F.col("doc_id").alias("kept_key"))
    return rows.join(keys, rows[key] == keys["kept_key"], "left_semi").drop(key)
