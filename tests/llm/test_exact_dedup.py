"""Exact duplicates against a plain grouping, with forced key collisions."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from comeback.llm.exact_dedup import duplicate_groups, split_buckets

TEXTS = ["a b", "ab", " a\tb\n", None, "", "\r\n", "A b", "a\xa0b", "long " * 9000, "long" * 9000, "é", "é", "x", "x", "x"]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {
        i: (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for _, i in members
    }


def test_groups_and_colliding_keys(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    for key, capacity in ((None, 1 << 17), (F.length("text").cast("long") % 2, 2)):
        rows = duplicate_groups(docs, capacity, key).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(TEXTS)
        assert len(rows) == len(TEXTS)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "t"), (5, "t"), (None, "t"), (None, "u")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in duplicate_groups(docs).collect())
    assert rows == [("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True)]
    assert duplicate_groups(docs.where("false")).count() == 0


def test_directory_splits_overfull_buckets():
    counts = {0: 5, 1: 5, 2: 1, 7: 1}
    assert split_buckets(counts, 5, max_depth=3) == [(0, 0), (1, 1), (2, 3), (4, 7)]
    assert split_buckets(counts, 100, max_depth=3) == [(0, 7)]
    assert split_buckets({3: 9}, 1, max_depth=2) == [(0, 1), (2, 2), (3, 3)]
