"""Scores of word pairs against the textbook formula, worked out cell by cell."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from frames import tables

from tweetflow.operators.bigrams import collocations
from tweetflow.plans import queries


def scores(pairs):
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (w1, w2), n in pairs.items():
        first[w1] += n
        second[w2] += n
    out = {}
    for (w1, w2), n in pairs.items():
        a, b = first[w1], second[w2]
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        ratio = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        out[w1, w2] = (n, a, b, -ratio if n * total < a * b else ratio)
    return out


def check(found, pairs):
    expected = scores(pairs)
    assert len(found) == len(expected)
    for r in found:
        n, a, b, score = expected[r.w1, r.w2]
        assert (r.n, r.first_n, r.second_n) == (n, a, b) and r.score == pytest.approx(score, abs=1e-6)


def test_scores_of_the_archive(spark):
    counts = {(r.w1, r.w2): r.n for r in queries.bigram_counts(spark, tables("odd")).collect()}
    check(queries.bigram_collocations(spark, tables("odd")).collect(), counts)


@pytest.mark.parametrize("pairs", [{}, {("a", "b"): 3}, {("a", "a"): 2, ("a", ""): 5, ("", "a"): 1}, {("of", "the"): 10**12, ("the", "of"): 10**12, ("san", "juan"): 7}])
def test_few_pairs(spark, pairs):
    counts = spark.createDataFrame([(*words, n) for words, n in pairs.items()], "w1 string, w2 string, n long")
    if max(pairs.values(), default=0) < 10**6:
        check(collocations(counts).collect(), pairs)
    else:  # a rare set phrase keeps its score beside very frequent words
        found = {(r.w1, r.w2): r.score for r in collocations(counts).collect()}
        assert found["san", "juan"] == pytest.approx(2 * 7 * (math.log(2 * 10**12 / 7) + 1), rel=1e-3)
