"""Repeated lines against all pairs of lines. Texts are made up for the test."""

import random

import pytest

from comeback.llm import line_dedup
from comeback.llm.line_dedup import repeated_lines, without_lines


def plain(texts, least):
    seen, removed = [], {}
    for doc_id, text in enumerate(texts):
        removed[doc_id] = []
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.encode().split())
            if words:
                if any(len(words & other) >= least * len(words | other) - 1e-9 for other in seen):
                    removed[doc_id].append(number)
                seen.append(words)
    return removed


@pytest.mark.parametrize("cell_entries", [line_dedup.CELL_ENTRIES, 20])  # the small one splits common words
def test_matches_all_pairs(spark, monkeypatch, cell_entries):
    monkeypatch.setattr(line_dedup, "CELL_ENTRIES", cell_entries)
    rng = random.Random(2)
    base = [[f"w{int(rng.expovariate(0.02))}" for _ in range(rng.choice([1, 4, 5, 12, 30, 110, 260]))] for _ in range(40)]
    texts = [None, "", "\n \n", "é\x1fx\né\x1fx"]
    for _ in range(70):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(500)}"
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    found = repeated_lines(docs)
    rows = found.collect()
    want = plain(texts, 0.8)
    assert {r.doc_id: r.removed for r in rows} == want and len(rows) == len(texts)
    assert any(want.values())
    for r in without_lines(docs, found).collect():
        lines = texts[r.doc_id] and [x for i, x in enumerate(texts[r.doc_id].split("\n")) if i not in want[r.doc_id]]
        assert r.text == (lines and "\n".join(lines) or texts[r.doc_id] and "")  or r.text == texts[r.doc_id]


def test_undecided_lines_meet_all_candidates(spark, monkeypatch):
    """A closest candidate that isn't similar leaves a line undecided; the others must still be compared."""
    compare, calls = line_dedup._similar, []

    def first_time_none(lines, pairs, least):
        calls.append(pairs)
        return compare(lines, pairs if len(calls) > 1 else pairs.where("false"), least)

    monkeypatch.setattr(line_dedup, "_similar", first_time_none)
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words + ["a"]), " ".join(words + ["b"]), " ".join(words + ["c"]), "alone"]
    rows = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed for r in rows}[2] == [0] and len(calls) == 2


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
