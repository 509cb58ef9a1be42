"""The text jobs: each reads tables of a folder and returns its result as a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import (
    embedding_dedup, exact_dedup, language, line_dedup, manifest, mixing, packing, page_text, phrases, quality, sharding, simhash, token_files,
)
from comeback.llm.common import read_documents, tokenizer_json
from comeback.sources.readers import table_path
from comeback.sources.store import store_folder

END_ID = 1


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over 3-word shingles and the group of documents within 3 bits of each other."""
    found = simhash.near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document's ids lie with their checksum."""
    path = f"{store_folder(spark, 'tokens')}/{uuid.uuid4().hex}"
    token_files.write_tokens(read_documents(spark, tables_dir), path, tokenizer_json("word_bpe_49k.json"), END_ID)
    return token_files.id_checksums(token_files.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens; one row per piece with the checksum of its ids."""
    pieces = packing.pack_documents(read_documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, white space aside."""
    return exact_dedup.duplicate_groups(read_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes, each with its place in its shard."""
    path = f"{store_folder(spark, 'slot-maps')}/{uuid.uuid4().hex}"
    placed = sharding.shard_documents(read_documents(spark, tables_dir), path, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources 3 : 1 : 2 to one and a half times all words; how many words each document gives."""
    mixed = mixing.mix_sources(read_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links at a cosine of 0.93 or more within its label, and its group."""
    return embedding_dedup.near_duplicates(spark.read.parquet(table_path(tables_dir, "embeddings")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from its text; a quarter of the documents is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language.identify_languages(docs, language.learn_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(spark.read.parquet(table_path(tables_dir, "pages")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that nearly repeat an earlier line of the corpus."""
    found = line_dedup.repeated_lines(read_documents(spark, tables_dir), least_similarity=0.8)
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality from its text; a fifth of the documents is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = quality.learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")), ~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases that occur a hundred times."""
    return phrases.collocations(read_documents(spark, tables_dir), least=100, top=2000)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether its proof notices a text that lost its line feeds.

    Half of the documents, chosen by the checksum of their ids, are checked with
    such a text; the others as they are.
    """
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)) == 0
    text = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    claimed = manifest.row_digest(*[text if name == "text" else F.col(name) for name in manifest.LEAF_COLUMNS]).alias("claimed")
    leaves, nodes = manifest.corpus_manifest(read_documents(spark, tables_dir), [claimed])
    checked = manifest.folded_roots(manifest.prove(leaves, nodes), "claimed")
    return checked.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
