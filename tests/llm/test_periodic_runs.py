"""Periodic runs against a plain search over all periods and places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tweetflow.llm.periodic_runs import SuffixTree, periodic_runs, run_digests, runs_of


def slow_runs(words, least=12):
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, 2 * q):
                found.setdefault((i, length), q)  # smaller periods come first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def slow_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_random_words(letters, least):
    rng = random.Random(letters)
    for n in [1, 2, 3, 12, 13, *(rng.randrange(20, 90) for _ in range(40))]:
        words = [rng.randrange(letters) for _ in range(n)]
        at = rng.randrange(n)
        words = (words[:at] + words[at:][: 1 + n // 9] * 5)[:n] if rng.random() < 0.7 else words
        assert [tuple(r) for r in runs_of(np.array(words), least).tolist()] == slow_runs(words, least)


def test_common_extensions():
    rng = random.Random(1)
    words = np.array([rng.randrange(1, 3) for _ in range(200)])
    tree = SuffixTree(words)
    i, j = np.array([(i, j) for i in range(201) for j in range(201) if i != j]).T
    for a, b, length in zip(i, j, tree.common(i, j), strict=True):
        assert (words[a : a + length] == words[b : b + length]).all()
        assert max(a, b) + length == 200 or words[a + length] != words[b + length]


def periodic_texts():
    rng = random.Random(5)
    out = []
    for i in range(60):
        phrase = " ".join(rng.choice(["ja", "nö", "yes", "no", "well"]) for _ in range(1 + i % 9))
        before, after = (" ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(30))) for _ in range(2))
        out.append(f"{before}\t{phrase} {phrase}\n" + f"{phrase}  " * rng.randrange(9) + after)
    return [*out, "la " * 20_000, "a b c " * 4 + "a b c", "x y " * 6, "y x " * 6]


def test_documents_match_a_plain_search(spark, texts):
    texts = texts[:90] + periodic_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 5000:
            continue
        expected = slow_runs(words)
        assert [tuple(r) for r in found[i].runs] == expected
        assert found[i].collapsed == slow_collapsed(words, expected)
    endless = found[texts.index("la " * 20_000)]
    assert (endless.runs, endless.collapsed) == ([(0, 20_000, 1)], "la")


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "c " * 14), (1, None), (None, "a b " * 7)], "doc_id long, text string")
    rows = sorted(run_digests(periodic_runs(docs)).collect(), key=lambda r: (r.doc_id is None, r.n_runs))
    assert [tuple(r)[:6] for r in rows] == [(1, 0, None, None, None, None), (1, 2, 0, 14, 2, 7000), (None, 1, 0, 14, 2, 7000)]
    assert run_digests(periodic_runs(docs.limit(0))).count() == 0
