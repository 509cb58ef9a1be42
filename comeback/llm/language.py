"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit a binary classifier over
hashed byte trigrams learns which half of the languages a text belongs to; the
language whose codeword fits all bits at the least loss is chosen, so a few
wrong bits do no harm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches

UNDETERMINED = "und"
GRAMS = 1 << 16
CHUNK = 1 << 20
_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """``codes`` has a row of -1 and 1 per language; ``weights`` the log-odds of each trigram for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def losses(self, text: str) -> np.ndarray:
        """Loss of each language's codeword: the sum of its bits' logistic losses."""
        odds = np.zeros(self.codes.shape[1])
        for grams in trigrams(text):
            odds += self.weights[grams].sum(axis=0, dtype="float64")
        return np.logaddexp(0, -self.codes * odds).sum(axis=1)


def has_letter(text: str) -> bool:
    """Whether the text has a letter; numerals such as ² and ½ are none."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of a whole text, ASCII letters lower-cased, in chunks of bounded size."""
    data = np.frombuffer(b" %b " % text.encode("utf-8", "replace").lower(), "uint8")
    for start in range(0, len(data) - 2, CHUNK):
        a = data[start : start + CHUNK + 2].astype("uint32")
        yield ((a[:-2] * 0x9E3779B1 ^ a[1:-1] * 0x85EBCA6B ^ a[2:] * 0xC2B2AE35) * 0x27D4EB2F) >> 16


def codewords(count: int, bits: int = 31, tries: int = 200) -> np.ndarray:
    """Codewords of ``count`` languages far apart: every split of the languages if few, else the best of seeded draws."""
    if count <= 5:  # all ways to split them in two
        splits = [[1 if split >> i & 1 else -1 for i in range(count)] for split in range(1, 1 << max(count - 1, 1))]
        return np.array(splits[: max(1, (1 << (count - 1)) - 1)], "int8").T.reshape(count, -1)
    rng, best, widest = np.random.default_rng(0), None, -1
    for _ in range(tries):
        codes = rng.choice(np.array([-1, 1], "int8"), (count, max(bits, 4 * count.bit_length())))
        apart = (codes[:, None, :] != codes[None]).sum(axis=2) + np.eye(count, dtype=int) * codes.shape[1]
        split = (abs(codes.sum(axis=0)) < count).all()
        if split and apart.min() > widest:
            best, widest = codes, apart.min()
    return best


def learn_languages(docs: DataFrame, usable: Column, sample_rows: int = 4000) -> LanguageModel:
    """Fit the bit classifiers on ``text`` and ``lang`` of the rows where ``usable`` holds and lang is not null.

    About ``sample_rows`` documents of each language are used, chosen by a hash
    of their ids; fewer if there are fewer.
    """
    bound_batches(docs.sparkSession)
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1), "int8"), np.zeros((GRAMS, 1), "float32"))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, round(1e6 * min(1, sample_rows / sizes[lang])))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                held = seen.setdefault(lang, np.zeros(GRAMS, "int64"))
                for grams in trigrams(text):
                    held += np.bincount(grams, minlength=GRAMS)
        for lang, held in seen.items():
            found = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(held[found])], names=["lang", "gram", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # GRAMS rows per language at most
    counts = np.zeros((len(languages), GRAMS))
    rows = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist(), dtype=str))
    counts[rows, table.column("gram").to_numpy()] = table.column("n").to_numpy()

    shares_of = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    bits = []
    for bit in codes.T:
        one, other = (shares_of[bit == side].mean(axis=0) if (bit == side).any() else np.full(GRAMS, 1 / GRAMS) for side in (1, -1))
        bits.append(np.log(one) - np.log(other))
    return LanguageModel(languages, codes, np.array(bits, "float32").T.copy())


def identify_languages(docs: DataFrame, model: LanguageModel, sure: float = 0.9) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every whole text.

    The score is the chosen language's share of the likelihood that the losses
    imply, from 0 to 1; below ``sure`` the text counts as ambiguous. Null texts
    and texts without a letter are ``und`` with score 0. Only the text decides;
    rows that repeat a doc_id or have none are classified one by one.
    """
    bound_batches(docs.sparkSession)

    def decode(text: str | None) -> tuple[str, float]:
        if not model.languages or text is None or not has_letter(text):
            return UNDETERMINED, 0.0
        losses = model.losses(text)
        best = int(losses.argmin())
        return model.languages[best], float(1 / np.exp(np.maximum(losses[best] - losses, -700)).sum())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decode(text) for text in batch.column("text").to_pylist()]
            scores = pa.array([score for _, score in found], "float64")
            doubtful = pa.array([score < sure for _, score in found], "bool")
            langs = pa.array([lang for lang, _ in found], "string")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), langs, scores, doubtful], names=["doc_id", "lang_pred", "score", "ambiguous"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
