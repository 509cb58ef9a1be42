"""The corpus manifest against a plain recursive tree, and proofs of parts of a corpus."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from comeback.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string"


def plain(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return plain("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(leaves):
    """The top and every leaf's siblings on the way to it."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(places):
            run = place - place % 3
            proofs[i] += [leaves[j] for j in range(run, min(run + 3, len(leaves))) if j != place]
        places = [place // 3 for place in places]
        leaves = [plain(leaves[i : i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row.source, []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        group = sorted(groups[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0, plain_leaf(r)))
        trees[source] = ([(r.doc_id, plain_leaf(r)) for r in group], *plain_tree([plain_leaf(r) for r in group]))
    root, over = plain_tree([trees[source][1] for source in sources])
    return sorted(
        (str(doc_id), leaf, subroot, root, "".join(proof + more))
        for source, more in zip(sources, over)
        for leaves, subroot, proofs in [trees[source]]
        for (doc_id, leaf), proof in zip(leaves, proofs)
    )


@pytest.fixture
def docs(spark):
    rng = random.Random(3)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 9, "hot": 300, "z": 28}
    rows = [(i, rng.choice([None, "", "text\nä", "x" * 50]), rng.choice([None, "en"]), source, rng.choice([None, 5]), "clash")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "no id", None, "a", 1, "clash"), (7, "again", "en", "b", 1, "clash"), (7, "again", "en", "b", 1, "clash")]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_tree_and_proofs(docs):
    levels = 2  # several rounds and blocks on small data
    leaves, nodes = manifest.corpus_manifest(docs, block_levels=levels)
    proved = manifest.prove(leaves, nodes, levels)
    found = sorted((str(r.doc_id), r.hash, r.subroot, r.root, r.proof) for r in proved.collect())
    assert found == expected(docs.collect())
    # Any part of the corpus can be proved by itself.
    part = manifest.prove(leaves.where("position % 5 = 1"), nodes, levels).collect()
    assert part and {(str(r.doc_id), r.hash, r.subroot, r.root, r.proof) for r in part} <= set(found)


def test_changed_rows_are_noticed(docs):
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    columns = [changed if name == "text" else F.col(name) for name in manifest.LEAF_COLUMNS]
    leaves, nodes = manifest.corpus_manifest(docs, [manifest.row_digest(*columns).alias("claimed"), F.col("text").isNull().alias("empty")])
    for row in manifest.folded_roots(manifest.prove(leaves, nodes), "claimed").collect():
        same = row.doc_id is None or row.doc_id % 2 == 1 or row.empty
        assert (row.folded_root == row.root) == same


def test_fewest_missing_nodes():
    assert list(manifest.missing_nodes(set(range(9)), 9)) == []
    assert list(manifest.missing_nodes({0, 1, 2}, 9)) == [(1, 1), (1, 2)]
    assert list(manifest.missing_nodes({3}, 4)) == [(1, 0)]
    assert list(manifest.missing_nodes({0}, 1)) == []


def test_one_row_and_none(docs):
    one = docs.where("source is null")
    leaves, nodes = manifest.corpus_manifest(one)
    row = manifest.prove(leaves, nodes).first()
    assert (row.root, row.subroot, row.proof) == (row.hash, row.hash, "")
    leaves, nodes = manifest.corpus_manifest(docs.where("false"))
    assert manifest.folded_roots(manifest.prove(leaves, nodes)).count() == 0
