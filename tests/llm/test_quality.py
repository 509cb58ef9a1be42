"""Pairwise quality ranking: held-out accuracy, order of scores and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from comeback.llm.quality import CUT_SCORE, fit_strengths, learn_quality, score_quality, text_features


def invented_documents():
    """Made-up good texts, and bad ones that shout or repeat a word."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = " ".join(rng.choices(words, k=rng.choice([12, 150]))) + "."
        good = i % 5 > 0
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join([text.split()[0]] * 40)
        rows.append((i, text, int(good)))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = invented_documents()
    odd = [None, "", " \n ", "\x00", "word " * 300_000]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + [(1000 + i, text, "x") for i, text in enumerate(odd)] + [(None, "a text", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(1000, None), (None, 1), (5000, 1)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 4 == 1
    found = score_quality(docs, learn_quality(docs, labels, ~held_out)).collect()
    assert len(found) == len(rows) + len(odd) + 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= CUT_SCORE) for r in found)
    by_id = {r.doc_id: r for r in found}
    tested = [(by_id[i].score, by_id[i].predicted, good) for i, _, good in rows if i % 4 == 1]
    assert sum(predicted == good for _, predicted, good in tested) > 0.97 * len(tested)
    assert np.mean([s for s, _, good in tested if good]) > np.mean([s for s, _, good in tested if not good]) + 0.3
    assert by_id[1000].score == by_id[1001].score and by_id[1004].predicted == 0


def test_every_labelled_document_counts(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, quality int")
    model = learn_quality(docs, labels, F.lit(True), 100)
    for absent in (3, 250, 599):
        assert not np.allclose(learn_quality(docs, labels, F.col("doc_id") != absent, 100).weights, model.weights, rtol=0, atol=1e-12)
    tested = {r.doc_id: r.predicted for r in score_quality(docs, model).collect()}
    assert sum(tested[i] == good for i, _, good in rows) > 0.97 * len(rows)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        scores = {r.score for r in score_quality(docs, learn_quality(docs, known, F.lit(True))).collect()}
        assert len(scores) == 1
    assert score_quality(docs.where("false"), learn_quality(docs.where("false"), labels, F.lit(True))).count() == 0


def test_strengths_minimise_the_pairwise_loss():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(80, 3))
    good = features @ [1.0, -2.0, 0.0] + rng.normal(size=80) > 0
    weights = fit_strengths(features, good, 4000, penalty=0.01)

    def loss(w):
        gaps = (features[good] @ w)[:, None] - features[~good] @ w
        return np.logaddexp(0, -gaps).mean() + 0.005 * w @ w

    assert all(loss(weights) < loss(weights + step) + 1e-4 for step in 0.2 * np.vstack([np.eye(3), -np.eye(3)]))


def test_features_of_texts_without_words():
    assert not text_features(None).any() and not text_features(" \n").any()
    assert text_features("a b a").shape == text_features("ü" * 3_000_000).shape
