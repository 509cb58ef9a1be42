"""Sharding: near equal bytes, gapless places, and maps edited rather than redone."""

import zlib

from comeback.llm.sharding import first_map, rebalance, shard_documents, stored_map


def test_shards_are_near_equal_and_gapless(spark, tmp_path):
    texts = [None, "", "é" * 10, *("x" * (i % 90) for i in range(3000))]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(9, texts[9], 3), (None, "z", 3)], "doc_id long, text string, shard int")
    rows = shard_documents(docs, str(tmp_path / "map"), shards=8, slots=512).collect()
    assert len(rows) == len(texts) + 2
    load, places = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        text = (texts[r.doc_id] if r.doc_id is not None else "z") or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        load[r.shard] += r.size
        places[r.shard].append(r.position)
    assert max(load) - min(load) < 0.01 * sum(load)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert {r.shard for r in rows if r.doc_id == 9} == {next(r.shard for r in rows if r.doc_id == 9)}


def test_growing_moves_few_slots(spark, tmp_path):
    docs, path = spark.range(4000).selectExpr("id AS doc_id", "repeat('w', int(id % 50)) AS text"), str(tmp_path / "map")
    first = {r.doc_id: r.shard for r in shard_documents(docs, path, shards=7).collect()}
    grown = {r.doc_id: r.shard for r in shard_documents(docs, path, shards=8).collect()}
    assert stored_map(spark, path)[0] == 2
    assert 0 < sum(first[i] != grown[i] for i in first) < 0.2 * len(first)
    assert shard_documents(docs.where("false"), str(tmp_path / "none")).count() == 0


def test_rebalance_keeps_what_is_level():
    assert rebalance(first_map(8, 4), [1] * 8, 4) == first_map(8, 4)
    placed = rebalance([0, 0, 0, 0], [5, 3, 2, 2], 2)
    assert {sum(s for s, p in zip([5, 3, 2, 2], placed) if p == shard) for shard in (0, 1)} <= {5, 6, 7}
