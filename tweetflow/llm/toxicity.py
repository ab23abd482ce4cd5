"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the model has a short vector per term, whose products weigh
pairs of terms: two harmless words can be harmful together, which additive weights miss.
It is fitted on a bounded sample of labelled documents; near copies in the sample count once,
so that one copied text cannot teach its whole vocabulary.  Every document is then scored
over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.samples import labelled_sample
from tweetflow.llm.storage import stored
from tweetflow.llm.words import LETTER_OR_DIGIT, slices

SAMPLE_DOCUMENTS = 10_000
TOXIC_FROM = 0.7
# The model's size: terms most clearly tied to the label, and numbers per term.
TERMS = 1024
FACTORS = 4
# Of so many other frequent terms, those are added that matter in pairs: pairs whose meeting goes
# with the label by at least so many standard errors.
FREQUENT_TERMS = 512
CLEAR_PAIR = 10.0

_STEPS = 300
_RATE = 0.05
_PENALTY = 1e-3


@dataclass
class Machine:
    """``terms`` are sorted hashes; a text's score is that of the set of its known terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts) -> np.ndarray:
        words = texts.runs(LETTER_OR_DIGIT, lower=True)
        hashes, of_word = words.hashes(), words.text_of()
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[place] == hashes
        pairs = np.unique(of_word[known] * len(self.terms) + place[known])
        text, term = pairs // len(self.terms), pairs % len(self.terms)
        n = len(texts)
        total = self.bias + np.bincount(text, self.weights[term], n)
        for factor in self.factors.T:
            total += (np.bincount(text, factor[term], n) ** 2 - np.bincount(text, factor[term] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _terms(column: pa.Array) -> pa.Array:
    """Distinct term hashes of each text, and the least hash of its four-word windows."""
    terms, sketches = [], []
    for texts in slices(column):
        words = texts.runs(LETTER_OR_DIGIT, lower=True)
        hashes = words.hashes()
        windows, whole = words.windows(hashes, 4)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            terms.append(np.unique(hashes[a:b]).view(np.int64))
            inside = windows[a:b][whole[a:b]]
            sketches.append(int((inside if len(inside) else np.r_[hashes[a:b], np.uint64(0)]).min().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(terms, pa.list_(pa.int64())), pa.array(sketches, pa.int64())], ["terms", "sketch"])


def _frequent_terms(sample: DataFrame, n: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``TERMS`` terms whose log odds between the classes are surest to differ from 0, and the most frequent others.

    ``sample`` has ``_toxic`` and distinct ``terms`` for each of its ``n`` texts, ``toxic`` of them toxic.
    """
    counts = sample.select("_toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        (F.sum("_toxic") + 0.5).alias("in_toxic"), (F.sum(1 - F.col("_toxic")) + 0.5).alias("in_clean")
    )
    a, b = F.col("in_toxic"), F.col("in_clean")
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (n - toxic + 1 - b))
    rated = counts.where(a + b > 8).select("term", (F.abs(odds) / F.sqrt(1 / a + 1 / b)).alias("sure"), (a + b).alias("texts"))
    clear = rated.where("sure > 4").orderBy(F.desc("sure"), "term").limit(TERMS)
    others = rated.where("sure <= 4").orderBy(F.desc("texts"), "term").limit(FREQUENT_TERMS)
    clear, others = (np.array([r.term for r in rows.collect()], dtype=np.int64).view(np.uint64) for rows in (clear, others))
    return np.sort(clear), np.sort(others)


def _presence(terms: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row per text, with 1 for each of the sorted hashes ``chosen`` that it holds."""
    of_text = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    every = np.concatenate([*terms, np.zeros(0, dtype=np.int64)]).astype(np.int64).view(np.uint64)
    place = np.minimum(np.searchsorted(chosen, every), len(chosen) - 1)
    known = chosen[place] == every
    x = np.zeros((len(terms), len(chosen)), dtype=np.float32)
    x[of_text[known], place[known]] = 1
    return x


def _paired(terms: list[np.ndarray], labels: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Those of the terms ``others`` that matter together with another one of them."""
    if not len(others) or not 0 < labels.sum() < len(labels):
        return others[:0]
    x = _presence(terms, others)
    x, y = x - x.mean(axis=0), labels - labels.mean()
    together = x.T @ (x * y[:, None].astype(np.float32)) / np.sqrt(len(y) * y.var())
    spread = x.std(axis=0) + 1e-9
    together /= spread[:, None] * spread
    np.fill_diagonal(together, 0)
    return others[np.abs(together).max(axis=0) >= CLEAR_PAIR]


def fit(terms: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray) -> Machine:
    """A machine over the sorted hashes ``chosen``, for sets of term hashes and their labels (0 or 1).

    Other terms are ignored.  The result is the same on every run.
    """
    labels = labels.astype(np.float32)  # single precision throughout: mixed products would copy the table
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not len(chosen):
        return Machine(np.zeros(1, dtype=np.uint64), float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, FACTORS)))
    x = _presence(terms, chosen)

    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)), np.random.default_rng(1).normal(0, 0.05, (len(chosen), FACTORS))]
    values = [v.astype(np.float32) for v in values]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, _STEPS + 1):
        bias, weights, factors = values
        sums = x @ factors
        total = bias + x @ weights + (sums**2 - x @ factors**2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(labels)
        seen = x.T @ error
        slopes = [
            np.array([error.sum()]),
            seen + _PENALTY * weights / 10,
            x.T @ (error[:, None] * sums) - seen[:, None] * factors + _PENALTY * factors / 10,
        ]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            values[i] = values[i] - _RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Machine(chosen, float(values[0][0]), values[1].astype(np.float64), values[2].astype(np.float64))


def is_held_out() -> Column:
    """Documents that no model may learn from: a fixed third, by checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame) -> Machine:
    """A machine fitted on up to ``SAMPLE_DOCUMENTS`` labelled documents outside the held-out third."""
    chosen = labelled_sample(labels.where("toxic IS NOT NULL"), SAMPLE_DOCUMENTS, ~is_held_out())
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    found = found.select("doc_id", "_toxic", F.arrow_udf(_terms, "struct<terms: array<bigint>, sketch: bigint>")("text").alias("t"))
    # Near copies meet here, and the one with the smallest id stays.
    first = found.groupBy("t.sketch").agg(F.min(F.struct("doc_id", "_toxic", "t.terms")).alias("first"))
    sample = stored(first.select("first.*"), "sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    clear, others = _frequent_terms(sample, n, toxic)
    # Only these terms of the sample reach the driver.
    wanted = F.lit(np.r_[clear, others].view(np.int64).tolist()).cast("array<bigint>")
    rows = sample.orderBy("doc_id", "_toxic", "terms").select("_toxic", F.array_intersect("terms", wanted).alias("terms")).collect()
    terms, toxic = [np.array(r.terms, dtype=np.int64) for r in rows], np.array([r["_toxic"] for r in rows])
    return fit(terms, toxic, np.sort(np.r_[clear, _paired(terms, toxic, others)]))


def toxicity_scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document, by its text alone.

    ``score`` is a probability; ``predicted`` is 1 from ``TOXIC_FROM`` on.  Texts that are null,
    empty or without known terms get the score of the bias.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(shared.value.score(t) for t in slices(column)), np.zeros(0)]))

    scored = docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
