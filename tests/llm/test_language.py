"""Language identification: held-out accuracy and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from comeback.llm.language import UNDETERMINED, codewords, identify_languages, learn_languages

# Invented syllables for six made-up languages.
SYLLABLES = {"aa": "ka to mi re", "bb": "schu ver gen ich", "cc": "ção não lh em", "dd": "the ing of an", "ee": "да не ра по", "ff": "eau oi que les"}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        lang = sorted(SYLLABLES)[i % 6]
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.choice([8, 200]))]
        rows.append((i, " ".join(words), lang if i % 10 else None, lang))
    odd = [None, "", "123 456 !?", "½ ² Ⅷ", "the the of an " * 100_000]
    rows += [(1000 + i, text, "aa" if i == 2 else None, None) for i, text in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    held_out = F.col("doc_id") % 7 == 0
    found = {r.doc_id: r for r in identify_languages(docs, learn_languages(docs, ~held_out, sample_rows=60)).collect()}
    assert len(found) == len(rows)
    tested = [(found[i].lang_pred, lang) for i, _, _, lang in rows if i % 7 == 0 and i < 1000]
    assert sum(a == b for a, b in tested) > 0.98 * len(tested)
    assert [found[1000 + i].lang_pred for i in range(5)] == [UNDETERMINED] * 4 + ["dd"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_codewords_are_apart():
    for count in (2, 3, 4, 5, 6, 40):
        codes = codewords(count)
        assert len({tuple(code) for code in codes}) == count
        assert all(abs(int(bit.sum())) < count for bit in codes.T)
    apart = (codewords(6)[:, None] != codewords(6)[None]).sum(axis=2)[np.triu_indices(6, 1)]
    assert apart.min() >= 10


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_languages(docs, F.lit(True))).first().lang_pred == UNDETERMINED
    one = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    model = learn_languages(one, F.lit(True))
    assert identify_languages(one, model).first().lang_pred == "en"
    assert identify_languages(one.where("false"), model).count() == 0
