"""The pipeline's stages on tables that repeat rows or lack ids. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as corpus

COLUMNS = "doc_id long, text string, source string, lang string"


def table(spark, rows, parts=3):
    return spark.createDataFrame([(*row, "en") for row in rows], COLUMNS).repartition(parts)


def sentences(count, words=40):
    rng = random.Random(5)
    return [" ".join("".join(rng.choices("aeioubcdfglmnprst", k=6)) for _ in range(words)) for _ in range(count)]


def test_documents_without_id_pass_the_language_stage(spark):
    docs = table(spark, [(1, "plain words here", "a"), (None, "more plain words", "a"), (None, None, "a"), (1, "12 34", "a")])
    found = corpus.drop_undetermined(spark, docs, "").collect()
    assert sorted(r.text for r in found) == ["more plain words", "plain words here"]


@pytest.mark.parametrize("stage", [corpus.drop_exact_copies, corpus.drop_near_copies])
def test_one_of_each_text_stays(spark, stage):
    one, two, three, four = sentences(4)
    rows = [(7, one, "a"), (7, one, "a"), (3, one, "a"), (None, two, "a"), (None, two, "a"), (None, three, "a"), (5, three, "a"), (5, four, "a")]
    found = stage(spark, table(spark, rows), "")
    assert found.columns == ["doc_id", "text", "source", "lang"]
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter([(3, one), (None, two), (5, three), (5, four)])


def test_mix_counts_repeated_rows_one_by_one(spark):
    rows = [(i // 4 if i % 5 else None, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(240)]
    rows += rows[:60]
    mixed = [corpus.mix_to_weights(spark, table(spark, rows, parts), "").drop("lang").collect() for parts in (2, 5)]
    words = sum(len(text.split()) for _, text, _ in rows)
    assert abs(sum(len(r.text.split()) for r in mixed[0]) - 1.5 * words) <= 3
    assert Counter(mixed[0]) <= Counter(2 * rows)
    assert Counter(mixed[0]) == Counter(mixed[1])


def test_whole_pipeline_keeps_clean_documents_and_extra_columns(spark, tmp_path):
    """Made-up documents: clean ones, an exact copy, a text without a letter, null and repeated ids, clashing column names."""
    rng = random.Random(6)
    clean = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(12)]
    texts = [*clean, clean[0] + " ", "½ ²", None]
    rows = [(None if i == 3 else min(i, 10), text, "en", f"s{i % 2}", 1, i, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row_key int, kept_key int")
    kept = docs
    for _, stage in corpus.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    found = {r.row_key: r for r in kept.collect()}
    assert set(range(1, 12)) < set(found) and len(found) == 12 and all(tuple(r) == rows[i] for i, r in found.items())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus.run(spark, str(tmp_path)).count() > 0


def test_stages_on_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus.STAGES:
        assert stage(spark, none, "").count() == 0
