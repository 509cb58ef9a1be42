"""Source mixing: targets, exact budgets and stable choices."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from comeback.llm import mixing
from comeback.llm.mixing import fit_counts, mix_sources, rank_documents, source_targets


def test_targets_share_the_excess():
    assert source_targets([100, 100, 100], [1, 1, 1], 300, 2) == [100, 100, 100]
    assert source_targets([10, 100, 100], [3, 1, 1], 200, 2) == [20, 90, 90]
    assert source_targets([10, 0], [1, 1], 15, 2) == [15, 0]
    assert source_targets([], [], 0, 2) == []


def test_budget_is_met_as_nearly_as_any_choice():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = np.array(sorted(rng.choice(np.arange(1, 40), 4, replace=False)))
        counts = rng.integers(0, 4, 4)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = fit_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = [int((np.array(choice) * lengths).sum()) for choice in product(*(range(c + 1) for c in counts))]
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_large_budgets_are_met_exactly_and_evenly():
    lengths, counts = np.arange(1, 3001), np.full(3000, 1000)
    budget = 1_234_567_891
    taken = fit_counts(lengths, counts, budget)
    assert (taken * lengths).sum() == budget
    share = budget / (lengths * counts).sum()
    assert abs(taken / counts - share).mean() < 0.01


@pytest.mark.parametrize("longest, copies", [(100, 1), (1000, 1), (5000, 1), (300, 3)])
def test_long_documents_get_their_share(longest, copies):
    lengths, counts = np.arange(1, longest + 1), np.full(longest, copies)
    budget = int((lengths * counts).sum()) // 2
    found = np.array([fit_counts(lengths, counts, budget, seed) for seed in range(40)])
    assert (found @ lengths == budget).all() and (found <= counts).all()
    assert len(np.unique(found, axis=0)) > 20
    for fifth in np.array_split(found.mean(axis=0) / copies, 5):
        assert 0.4 < fifth.mean() < 0.6


def test_very_long_documents_are_taken_now_and_then():
    lengths, counts = np.array([*range(1, 1001), 150_000, 400_000]), np.ones(1002, "int64")
    found = np.array([fit_counts(lengths, counts, 500_000, seed) for seed in range(60)])
    assert (found @ lengths == 500_000).all()
    assert (found[:, -2:].mean(axis=0) > 0.2).all() and (found[:, -2:].mean(axis=0) < 0.8).all()


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_mix(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket_rows)
    rows = [(i, " ".join(["w"] * (i % 23)), ["a", "b", None, "c"][(i % 17) % 4], 1) for i in range(1200)]
    rows += [(5000, None, "a", 1), (5001, "\x1f \xa0", "only", 1), (None, "x y", "b", 1), (7, "w w", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert len(found) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.taken == r.copies * r.size and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.source_size == sum(x.size for x in found if x.source == r.source) if r.doc_id == 7 else True
    order = ["a", "b", "c", "only", None]
    wanted = source_targets([size[s] for s in order], [3, 1, 2, 3, 1], 1.5 * sum(size.values()), 2)
    for source, words in zip(order, wanted):
        assert target[source] == pytest.approx(words) and abs(taken[source] - words) <= 1


def test_only_documents_with_words_are_ranked(spark):
    sizes = spark.createDataFrame([(i, "a", i % 3) for i in range(30)], "doc_id long, source string, size long")
    fitted = spark.createDataFrame([("a", 1, 10, 4), ("a", 2, 10, 7)], "source string, size long, rows long, extra long")
    found = rank_documents(sizes, fitted, seed=1).groupBy("size").agg({"*": "count", "chosen": "sum"}).collect()
    assert sorted(map(tuple, found)) == [(1, 10, 4), (2, 10, 7)]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
