"""Embedding near-duplicates against all pairs."""

import numpy as np

from comeback.llm.embedding_dedup import CoverTree, close_pairs, near_duplicates, unit


def plain(rows, least):
    """Links and components over all pairs of usable rows."""
    good = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v, "float32").astype("float64")
            good[i] = (x / np.linalg.norm(x), label)
    links = {i: set() for i, _, _ in rows}
    for i, (a, p) in good.items():
        for j, (b, q) in good.items():
            if i != j and p == q and len(a) == len(b) and a @ b >= least:
                links[i].add(j)
    component = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([component[i], *(component[j] for j in near)])
            changed |= low < component[i]
            component[i] = low
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


def make_rows():
    """Invented vectors: tight and loose clusters, copies, and unusable ones."""
    rng, rows = np.random.default_rng(2), []
    for label in (0, 1, 2):
        centres = rng.normal(size=(12, 8))
        for k in range(150):
            spread = rng.choice([0.0, 0.05, 0.25, 1.0])
            rows.append([float(x) for x in (centres[k % 12] + spread * rng.normal(size=8)).astype("float32")])
    rows = [(3 * i, v, i // 150 if i % 40 else None) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 0.0], [2.0, 0.0], [1.0], [-0.0, 1e-30], [0.0, 1e30]]
    return rows + [(3 * i + 1, v, 1) for i, v in enumerate(odd)]


def test_matches_all_pairs(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    for options in ({}, {"block_rows": 20, "sample_rows": 100}):
        found = near_duplicates(docs, 0.93, **options).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: tuple(r)[1:] for r in found} == plain(rows, 0.93)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_trees_lose_no_pair():
    rng = np.random.default_rng(4)
    for dims in (2, 3, 30):
        a, b = (unit(rng.normal(size=(200, dims))) for _ in range(2))
        i, j = close_pairs(CoverTree(a), CoverTree(b), 0.8)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(np.einsum("nd,md->nm", a, b) >= 0.8))))
