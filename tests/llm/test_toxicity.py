"""Held-out accuracy, pairs of terms, and scores that depend on the text alone."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from corpus_texts import tables
from pyspark.sql import functions as F

from tweetflow.llm import toxicity
from tweetflow.llm.words import LETTER_OR_DIGIT, slices


def test_pairs_are_learned_that_single_weights_miss():
    rng = np.random.default_rng(0)
    sets = [rng.choice(6, rng.integers(1, 5), replace=False) for _ in range(3000)]
    labels = np.array([int((0 in s) == (1 in s)) for s in sets])  # no sum of single weights can tell
    terms = [np.sort(s).astype(np.int64) for s in sets]
    machine = toxicity.fit(terms, labels, np.arange(6, dtype=np.uint64))
    x = np.array([[t in s for t in range(6)] for s in sets], dtype=float)
    total = machine.bias + x @ machine.weights + ((x @ machine.factors) ** 2 - x @ machine.factors**2).sum(axis=1) / 2
    assert ((total > 0) == labels).mean() > 0.97


def test_pairs_of_words_that_mean_nothing_alone(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    sets = [rng.choice(40, 12, replace=False) for _ in range(4000)]
    rows = [(i, " ".join(words[j] for j in s), int((0 in s) == (1 in s))) for i, s in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    machine = toxicity.fit_on(docs, docs.selectExpr("doc_id", "label AS toxic"))
    scored = toxicity.toxicity_scores(docs, machine).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([(r.score > 0.5) == r.label for r in scored]) > 0.95
    for r in scored[:50]:  # the same scores by a plain sum over pairs
        at = [i for i, t in enumerate(machine.terms) if int(t) in hashes_of(r.text)]
        total = machine.bias + sum(machine.weights[i] for i in at)
        total += sum(machine.factors[i] @ machine.factors[j] for i in at for j in at if i < j)
        assert abs(r.score - 1 / (1 + np.exp(-total))) < 1e-6


def hashes_of(text):
    (one,) = slices(pa.array([text]))
    return set(one.runs(LETTER_OR_DIGIT, lower=True).hashes().tolist())


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{tables('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity.toxicity_scores(docs, toxicity.fit_on(docs, labels))
    rows = scores.join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and 0 <= r.score <= 1 for r in rows)
    # A twentieth of the labels is wrong, so agreement cannot reach 1.
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93
    flagged = [r.toxic for r in rows if r.predicted]
    assert len(flagged) > 60 and np.mean(flagged) > 0.95


def test_odd_rows_and_no_labels(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(docs.withColumn("score", F.lit("x")), toxicity.fit_on(docs, none)).collect()
    assert len(rows) == len(texts) and all(r.predicted == 0 for r in rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    machine = toxicity.fit_on(docs, labels)
    by_text = {}
    for r in toxicity.toxicity_scores(docs, machine).collect():
        assert by_text.setdefault(texts[r.doc_id], r.score) == r.score
    assert toxicity.toxicity_scores(docs.limit(0), machine).count() == 0
