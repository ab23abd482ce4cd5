"""Source targets by plain resharing, and budgets met to within one document."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tweetflow.llm import mixing


def slow_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        weights = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / weights for s in names}
        above = {s for s in names if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_and_budgets(docs, texts):
    rows = mixing.mixing_counts(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        assert r.taken <= 3 * r["size"]
    expected = slow_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= largest[s] / 2 + 1


def test_mix_holds_each_document_as_often_as_counted(docs):
    counted = {r.doc_id: r.taken for r in mixing.mixing_counts(docs.repartition(3)).where("size > 0").collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    size = F.sum(mixing.word_count("text")).alias("n")
    found = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(size).where("n > 0").collect()}
    assert found == {i: n for i, n in counted.items() if n}


@pytest.mark.parametrize("at_once", [100_000, 3])
def test_equal_rows_are_taken_as_the_budget_needs(spark, monkeypatch, at_once):
    monkeypatch.setattr(mixing, "ROWS_AT_ONCE", at_once)
    rows = [(1, "ten words " * 5, "a", 7)] * 100 + [(i, "w " * (i % 30), "b", 8) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key int").repartition(4)
    counts = mixing.mixing_counts(docs)
    for row in counts.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("most")).collect():
        assert abs(row.taken - row.target) <= row.most / 2 + 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first() == counts.agg(F.sum("taken")).first()


def test_empty_and_wordless_tables(spark, docs):
    assert mixing.mixing_counts(docs.limit(0)).count() == 0
    rows = mixing.mixing_counts(spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id bigint, text string, source string")).collect()
    assert [(r["size"], r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2
