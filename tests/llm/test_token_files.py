"""Token files: exact round trip, order, encodings and selective reads."""

import glob
import os
import zlib
from array import array

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comeback.llm import tokens
from comeback.llm.common import tokenizer_json
from comeback.llm.token_files import id_checksums, read_tokens, write_tokens
from comeback.llm.tokens import Encoder

TEXTS = ["Hello, world!", None, "", "  two  spaces\n\n\nand lines \n", "é é 　x\x1cy\x00z", "<|endoftext|> it's 42²", "Éa|x<|endoftext|>ÉB!?. İI. dogs'' WORD$$$ x_", "a " * 3000, "Hello, world!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("stretch", [1 << 20, 5])
def test_encoder_equals_the_library(name, stretch, monkeypatch):
    monkeypatch.setattr(tokens, "STRETCH", stretch)
    definition = tokenizer_json(name)
    library = Tokenizer.from_str(definition)
    texts = [t or "" for t in TEXTS]
    texts += [a + b + c for a in ("x", " ", "\n", "\t", "") for b in ("\n", " ", "\r\n", "\xa0", "!") for c in ("\n", " y", "'s", " ", "")]
    for limit in (0, 1000):
        encoder = Encoder(definition, max_pieces=limit)
        for _ in range(2):
            assert [array("I", ids).tolist() for ids in encoder.encode(texts)] == [
                e.ids for e in library.encode_batch(texts, add_special_tokens=False)
            ]


def test_round_trip(spark, tmp_path):
    definition, path = tokenizer_json("word_bpe_49k.json"), str(tmp_path / "tokens")
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    write_tokens(docs.repartition(3), path, definition, end_id=1)
    library, start = Tokenizer.from_str(definition), 0
    sums = {r.doc_id: r for r in id_checksums(read_tokens(spark, path)).collect()}
    rows = read_tokens(spark, path).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, reversed(TEXTS)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id].ids_crc32 == zlib.crc32(array("I", ids).tobytes())
        start += len(ids)
    chosen = read_tokens(spark, path, F.col("doc_id") == 96).collect()
    assert chosen == [r for r in rows if r.doc_id == 96]


def test_files_are_ordered_encoded_and_indexed(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text")), path, tokenizer_json("word_bpe_49k.json"), 1)
    last = -1
    for name in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        file = pq.ParquetFile(name)
        ids = file.read(["doc_id"]).column(0).to_pylist()
        assert ids == sorted(ids) and ids[0] > last
        last = ids[-1]
        columns = {c.path_in_schema: c for c in (file.metadata.row_group(0).column(i) for i in range(5))}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer_json("word_bpe_49k.json"), 1)
    assert id_checksums(read_tokens(spark, str(tmp_path / "none"))).count() == 0
