"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import hashlib
import re

import pytest
from corpus_texts import prose, tables

from tweetflow.llm.decontaminate import _by_items, benchmark_hits


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_hits(texts, items):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if words else []:
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        names = ",".join(sorted(str(i) for i in found if i is not None))
        out.append((len(words), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return out


def items_from(texts):
    """Passages cut out of the documents, short items, repeats, and items found nowhere."""
    cut = [(10 + i, " ".join((texts[i + 20] or "").split()[3 : 3 + 4 * i])) for i in range(12)]
    whole = [(1, "Two WORDS"), (2, ""), (3, None), (4, "one"), (5, prose(500, 40)), (6, "x x x x x x x x x x x"), (None, "a, b; c")]
    return cut + whole + cut[5:8] + [(40, cut[9][1])]


@pytest.mark.parametrize("short", [True, False])
def test_hits_match_a_full_search(spark, docs, texts, short):
    items = [i for i in items_from(texts) if short or len(words_of(i[1])) >= 10]
    rows = benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == slow_hits(texts, items)


def test_stored_tables_match_a_full_search(spark):
    docs, benchmark = (spark.read.parquet(f"{tables('odd')}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = docs.select("doc_id", "text").collect()
    expected = slow_hits([r.text for r in rows], [tuple(r) for r in benchmark.select("item_id", "text").collect()])
    found = benchmark_hits(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == sorted((r.doc_id, *e) for r, e in zip(rows, expected, strict=True))
    assert any(r.contaminated for r in found)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert not benchmark_hits(docs, none).where("contaminated").count()
    assert benchmark_hits(docs.limit(0), none).count() == 0


def test_passages_that_many_items_share_list_them_once(spark):
    shared = prose(900, 30)
    items = [(i, f"{shared} {prose(1000 + i, 12)}") for i in range(1000)]
    texts = [shared, f"so {shared} it is", items[5][1], prose(901, 30)]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    rows = benchmark_hits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), frame).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == slow_hits(texts, items)
    passages = [(i, " ".join(words_of(t)[at : at + 10]).encode()) for i, t in items for at in range(21)]
    _, members = _by_items(spark.createDataFrame(passages, "item_id bigint, digest binary"))
    assert members.count() == 1000  # not once for each of the 21 shared passages
