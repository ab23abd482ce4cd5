"""Ranked search against scores computed plainly for every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from corpus_texts import prose, tables

from tweetflow.llm import lexical_search
from tweetflow.llm.lexical_search import best_documents


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def slow_best(docs, items, k=10):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_words = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // n_words
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if t in c)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [1_000_000, 100])
def test_results_match_plain_scores(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", at_once)
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, prose(3, 50), 1), (7, prose(7, 26), 1)]
    items = [(1, prose(7, 30)), (2, "the THE the of"), (3, "nowhere"), (4, None), (5, ""), (6, "ÀÉ straße x"), (7, prose(99, 300)), (8, texts[-30])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int").repartition(4)
    found = best_documents(docs, spark.createDataFrame([*items, items[0]], "item_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == slow_best([r[:2] for r in rows], items)


def test_texts_of_one_item_are_one_query(spark, docs, texts):
    items = spark.createDataFrame([("a", "the of"), ("a", "have the"), ("a", "the of")], "item_id string, text string")
    expected = slow_best(list(enumerate(texts)), [("a", "the of have the")], k=3)
    assert sorted(map(tuple, best_documents(docs, items, k=3).collect()), key=str) == expected


def test_stored_tables(spark):
    docs, items = (spark.read.parquet(f"{tables('sf0.01')}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = [[tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    assert sorted(map(tuple, best_documents(docs, items).collect()), key=str) == slow_best(*plain)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the of")], "item_id bigint, text string")
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(docs.limit(0), items).count() == 0
