"""Collocations against counting by brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from comeback.llm.phrases import collocations


def counted_plainly(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for m in range(1, 6):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    found = set()
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {q[i : i + m] for q, a in candidates.items() for m in range(2, len(q)) for i in range(len(q) - m + 1) if a >= n[q[i : i + m]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, k = min((1000 * a * totals[lang] // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_against_brute_force(spark, slice_bytes):
    rng = random.Random(5)
    words = ["the", "The", "of", "É", "é", "ice", "cream", "new", "york", "city", "x\x0by", "\xa0", "a\x00b"] + [f"w{i}" for i in range(30)]
    fixed = ["new york city", "ice cream", "of the", "as a matter of fact"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n"]
    rows = [(None, "en"), ("", "en"), (" .\n", None), ("word", ""), ("again again again again again again", "")]
    for _ in range(300):
        text = "".join(rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice(marks) for _ in range(rng.randint(1, 40)))
        rows.append((text, rng.choice(["en", "en", "de", None])))
    rows += [("all of this text repeats, word by word", "fr")] * 9
    docs = spark.createDataFrame([(i % 200, *row, "clash") for i, row in enumerate(rows)], "doc_id long, text string, lang string, prefix string")
    assert {tuple(row) for row in collocations(docs, least=4, top=60, slice_bytes=slice_bytes).collect()} == counted_plainly(rows, 4, 60)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
