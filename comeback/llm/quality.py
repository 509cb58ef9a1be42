"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, so that the better of two
documents is the stronger one with a probability that depends on the difference
of their strengths alone. Strengths are linear in features of the whole text;
the weights come from preference pairs, each a good and a bad labelled document,
by logistic loss on their feature differences. A quantile of the strengths then
separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches

# Kinds of bytes: control, space, line end, digit, upper case, lower case, beyond ASCII, then punctuation by its use.
KINDS = np.zeros(256, "uint8")
for _kind, _bytes in enumerate(
    (b" \t", b"\r\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)),
     b".,", b";:", b"!?", b"'\"`", b"()[]{}<>", b"-_/\\", b"|", b"#%&*$@+=~^"), 1
):
    KINDS[list(_bytes)] = _kind
N_KINDS = int(KINDS.max()) + 1
FEATURES = N_KINDS * N_KINDS + 4
CHUNK = 1 << 20
CUT_SCORE = 0.3


@dataclass
class QualityModel:
    """A document's strength is ``features @ weights``; ``cut`` is the strength that scores CUT_SCORE."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that rise with the strength."""
        odds = features @ self.weights - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text: how often each kind of byte follows each other, and how much its words repeat.

    Null counts as empty; a text without words has zeros only.
    """
    found = np.zeros(FEATURES)
    words = (text or "").split()
    if not words:
        return found
    data = KINDS[np.frombuffer(b" %b " % text.encode("utf-8", "replace"), "uint8")]
    for start in range(0, len(data) - 1, CHUNK):
        part = data[start : start + CHUNK + 1].astype("int64")
        found[:-4] += np.bincount(part[:-1] * N_KINDS + part[1:], minlength=FEATURES - 4)
    found[:-4] = np.sqrt(found[:-4] / (len(data) - 1))
    found[-4:] = (
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        len(set(words)) / len(words),
        min(len(text) / len(words), 50) / 10,
        np.log1p(len(words)) / 10,
    )
    return found


def fit_strengths(features: np.ndarray, good: np.ndarray, pairs: int, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights that make the good document of each pair the stronger one, by Newton steps on the mean logistic loss.

    ``pairs`` seeded pairs are drawn so that all documents of both kinds appear equally often.
    """
    rng = np.random.default_rng(0)
    sides = []
    for side in (good, ~good):
        rows = np.flatnonzero(side)
        sides.append(np.concatenate([rng.permutation(rows) for _ in range(-(-pairs // len(rows)))])[:pairs])
    differences = features[sides[0]] - features[sides[1]]
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -700, 700)))  # chance that the worse one wins
        slope = penalty * weights - differences.T @ lost / pairs
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / pairs
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, group_rows: int = 10_000, pairs: int = 20_000) -> QualityModel:
    """Fit the ranking on all documents whose ``quality`` in ``labels`` is 0 or 1 and for which ``usable`` holds.

    They are dealt by a hash of their ids into groups of about ``group_rows`` or
    somewhat more. Each group is ranked in a task of its own, and the model has
    the mean weights of all groups that hold both kinds. The cut is the mean of
    the groups' quantiles of strength at their share of bad documents. A
    document with several labels counts as often; with labels of one kind only,
    or none, every document scores the same.
    """
    bound_batches(docs.sparkSession)
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("int"))
    chosen = docs.where(usable).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    labelled = F.col("doc_id") == F.col("labelled_id")
    groups = max(1, chosen.select("doc_id").join(marks, labelled).count() // group_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text).astype("float32").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, "binary")], names=["doc_id", "features"])

    def unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        group = group.sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("features", "ascending")])
        features = np.frombuffer(b"".join(group.column("features").to_pylist()), "float32").reshape(-1, FEATURES)
        return features.astype("float64"), group.column("quality").to_numpy() == 1

    def rank(group: pa.Table) -> pa.Table:
        features, good = unpack(group)
        weights = [] if good.all() or not good.any() else [fit_strengths(features, good, pairs).tobytes()]
        return pa.table({"rows": pa.array([len(good)] * len(weights), "int64"), "weights": pa.array(weights, "binary")})

    # Features are narrower than texts, so they are what the join may have to move.
    described = chosen.mapInArrow(describe, "doc_id long, features binary").join(marks, labelled)
    group = F.pmod(F.xxhash64("doc_id", F.lit("quality group")), F.lit(groups)).alias("group")
    rows = described.select(group, "doc_id", "quality", "features").persist(StorageLevel.MEMORY_AND_DISK)
    fits = rows.groupBy("group").applyInArrow(rank, "rows long, weights binary").toArrow().sort_by("weights")
    if not fits.num_rows:
        rows.unpersist()
        return QualityModel(np.zeros(FEATURES), 0.0)
    weights = np.average([np.frombuffer(fit) for fit in fits.column("weights").to_pylist()], axis=0, weights=fits.column("rows").to_numpy())

    def find_cut(group: pa.Table) -> pa.Table:
        features, good = unpack(group)
        return pa.table({"rows": [len(good)], "cut": [float(np.quantile(features @ weights, 1 - good.mean(), method="midpoint"))]})

    cuts = rows.groupBy("group").applyInArrow(find_cut, "rows long, cut double").toArrow().sort_by([("cut", "ascending"), ("rows", "ascending")])
    rows.unpersist()
    return QualityModel(weights, float(np.average(cuts.column("cut").to_numpy(), weights=cuts.column("rows").to_numpy())))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from CUT_SCORE on) for every row of ``docs``.

    Only the whole text decides; null counts as empty. Rows that repeat a
    doc_id or have none are scored one by one.
    """
    bound_batches(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(text) for text in batch.column("text").to_pylist()]).reshape(-1, FEATURES)
            scores = model.score(features)
            predicted = (scores >= CUT_SCORE).astype("int32")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(predicted)], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double, predicted int")
