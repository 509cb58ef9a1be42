"""SimHash near-duplicates against all pairs."""

import random

import xxhash

from comeback.llm.simhash import fingerprints, near_duplicates


def plain_fingerprint(text, size):
    raw = (text or "").encode()
    for upper, lower in zip(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
        raw = raw.replace(bytes([upper]), bytes([lower]))
    words = [w for w in raw.replace(b"\t", b" ").replace(b"\n", b" ").replace(b"\r", b" ").replace(b"\x0b", b" ").replace(b"\x0c", b" ").split(b" ") if w]
    if not words:
        return 0
    shingles = [words[i : i + size] for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest reachable id over links of ``distance`` bits or fewer."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def make_texts():
    """Invented texts: groups of near copies, exact copies, odd white space, empty and null ones."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(200)]
    texts = [None, "", " \n\t ", "One", "one two", "ONE two three", "É é", "."]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append("\n".join(base).upper())
    return texts + texts[-4:]


def check(spark, texts, distance):
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in near_duplicates(docs, 3, distance).collect()}
    prints = {i * 3: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints, distance)


def test_groups_match_all_pairs(spark):
    check(spark, make_texts(), 3)


def test_wider_and_narrower_distances(spark):
    for distance in (0, 8):
        check(spark, make_texts()[:60], distance)


def test_hot_keys_are_cut_into_blocks(spark):
    """Chains of fingerprints one bit apart share keys; small blocks must still connect them."""
    from pyspark.sql import functions as F

    from comeback.llm import simhash
    from comeback.llm.components import blocks_by_key, connected_components

    values = [0]
    for bit in range(40):
        values.append(values[-1] ^ (1 << bit))
    prints = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    small = lambda rows, key, member, spread, block_rows=4: blocks_by_key(rows, key, member, spread, block_rows)
    original, simhash.blocks_by_key = simhash.blocks_by_key, small
    try:
        components = connected_components(simhash.close_fingerprints(prints, 3))
        assert components.where("component = 0").count() == len(values)
        assert components.agg(F.countDistinct("node")).first()[0] == components.count()
    finally:
        simhash.blocks_by_key = original


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "z")], schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("4", "4"), ("None", "4"), ("None", "None")]
    assert fingerprints(spark.createDataFrame([(1, None)], schema), 3).first().fingerprint == 0
