"""Packing: every token in one piece, windows full, step groups balanced."""

import random
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from comeback.llm.common import tokenizer_json
from comeback.llm.packing import Packer, pack_documents


def test_packer_fills_every_window_but_the_last():
    for seed in range(30):
        rng, packer, lengths, windows = random.Random(seed), Packer((8, 16, 32)), {}, []
        for doc in range(rng.randrange(60)):
            lengths[doc] = rng.choice([1, 2, 5, 8, 9, 17, 31, 32, 33, 200])
            packer.add(doc, array("I", range(lengths[doc])).tobytes())
            if packer.tokens > 300:
                windows += packer.windows()
        windows += packer.windows(last=True)
        seen = defaultdict(list)
        for size, window in windows:
            for piece in window:
                seen[piece.doc[0]] += range(piece.start, piece.start + piece.length)
        assert {doc: sorted(places) for doc, places in seen.items()} == {doc: list(range(n)) for doc, n in lengths.items()}
        open_windows = [sum(p.length for p in window) for size, window in windows if sum(p.length for p in window) != size]
        assert len(open_windows) <= 1 and all(n < 8 for n in open_windows)


def test_pieces_give_the_documents_back(spark):
    rng = random.Random(3)
    texts = [None, "", " "] + [" ".join(rng.choice(["some", "words", "unbelievable"]) for _ in range(rng.choice([1, 90, 700, 5000]))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(7, texts[7], 5)], "doc_id long, text string, start int")
    definition = tokenizer_json("byte_bpe_50k.json")
    pieces = pack_documents(docs.coalesce(2), definition, end_id=1, pool_tokens=5000).collect()
    library, sequences, found = Tokenizer.from_str(definition), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append(p)
        found[p.doc_id] += zip(range(p.start, p.start + p.length), array("I", bytes(p.ids)))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(found[i]) == sorted([*enumerate(ids)] * (2 if i == 7 else 1))
        assert {p.doc_tokens for p in pieces if p.doc_id == i} == {len(ids)}
    steps, padding = defaultdict(set), 0
    for sequence, parts in sequences.items():
        offset = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == offset
            offset += p.length
        assert offset <= 2048
        padding += p.window - offset
        steps[p.step_id].add((sequence, p.window))
    assert padding < 2 * 2048
    for windows in steps.values():
        assert len({size for _, size in windows}) == 1 and sum(size for _, size in windows) <= 1 << 15


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json("byte_bpe_50k.json"), 1).count() == 0
