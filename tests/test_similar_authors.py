"""Similar authors against counting every pair; the limit for busy users must not change results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tweetflow.operators import similar
from tweetflow.operators.similar import similar_authors


def counted(links, k):
    users = defaultdict(set)
    for author, user in links:
        users[author].add(user)
    out = {}
    for a in users:
        near = [(len(users[a] & users[b]) / len(users[a] | users[b]), b, len(users[a] & users[b])) for b in users if b != a and users[a] & users[b]]
        for rank, (similarity, b, shared) in enumerate(sorted(near, key=lambda r: (-r[0], r[1]))[:k], 1):
            out[a, rank] = (b, shared, similarity)
    return out


@pytest.mark.parametrize("busy", [0, 4, 1000])
def test_agrees_with_counting_all_pairs(spark, busy):
    rng = random.Random(busy)
    links = [(rng.randrange(60), int(rng.random() ** 2 * 80)) for _ in range(250)]
    links += [(author, 500) for author in range(0, 120)]  # one user retweets nearly everyone
    links += [(author, 501) for author in range(50, 90)] + [(900, 900), (901, 902)]
    found = similar_authors(spark.createDataFrame(links + links[:40], "author long, user long"), 3, busy).collect()
    assert {(r.author_id, r.rank): (r.similar_author_id, r.shared, r.similarity) for r in found} == counted(links, 3)
    assert len(found) == len(counted(links, 3))


def test_no_retweets(spark):
    assert similar_authors(spark.createDataFrame([(1, None)], "author long, user long")).count() == 0


def test_pairs_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_PAIRS", 500)
    # Two users share 100 classes and a third has half of them: 22,500 pairs from 250 rows.
    rows = [(c, user) for c in range(100) for user in (1, 2, 3) if user < 3 or c < 50]
    shared = similar._shared_users(spark.createDataFrame(rows, "class long, user long"))
    assert {(r["class"], r.other_class): r.shared for r in shared.collect()} == {(a, b): 3 if max(a, b) < 50 else 2 for a in range(100) for b in range(100)}
    sizes = shared.rdd.mapPartitions(lambda rows: [sum(r.shared for r in rows)]).collect()
    assert len(sizes) == 22_500 // 500 + 1 and max(sizes) < 3 * 500


def test_results_do_not_depend_on_the_pairs_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_PAIRS", 50)
    rng = random.Random(7)
    links = [(rng.randrange(40), int(rng.random() ** 2 * 30)) for _ in range(300)]
    found = similar_authors(spark.createDataFrame(links, "author long, user long"), 3, 8).collect()
    assert {(r.author_id, r.rank): (r.similar_author_id, r.shared, r.similarity) for r in found} == counted(links, 3)
