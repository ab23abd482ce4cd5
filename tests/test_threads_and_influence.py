"""Reply threads and influence scores against plain loops over small graphs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from frames import tables

from tweetflow.operators.influence import page_rank
from tweetflow.operators.threads import conversation_threads
from tweetflow.plans import queries


def plain_threads(parent_of):
    starts = {}
    for tweet in parent_of:
        seen, at = set(), tweet
        while at not in seen and parent_of[at] in parent_of:
            seen.add(at)
            at = parent_of[at]
        starts[tweet] = (None, None) if at in seen else (at, len(seen))
    sizes = Counter(root for root, _ in starts.values())
    return {t: (root, depth, root and sizes[root]) for t, (root, depth) in starts.items()}


def threads_of(spark, parent_of):
    rows = conversation_threads(spark.createDataFrame(list(parent_of.items()), "tweet_id bigint, reply_to bigint")).collect()
    assert len(rows) == len(parent_of)
    return {r.tweet_id: tuple(r)[1:] for r in rows}


def test_threads_with_loops_and_missing_parents(spark):
    rng = random.Random(3)
    parent_of = {i: rng.choice([None, rng.randrange(1, i + 1), 9999]) for i in range(1, 400)}
    parent_of |= {1001: 1002, 1002: 1003, 1003: 1001}  # a loop
    parent_of |= {1004: 1003, 1005: 1004, 1006: 1004, 1007: 1007}  # a tree that hangs from it, and a reply to itself
    assert threads_of(spark, parent_of) == plain_threads(parent_of)


def test_a_chain_of_ten_thousand_replies(spark):
    found = threads_of(spark, {i: i - 1 for i in range(1, 10_001)})
    assert found == {i: (1, i - 1, 10_000) for i in range(1, 10_001)}


def test_no_tweets_at_all(spark):
    assert threads_of(spark, {1: None}) == {1: (1, 0, 1)}
    assert conversation_threads(spark.createDataFrame([], "tweet_id bigint, reply_to bigint")).count() == 0


def plain_scores(nodes, links, damping=0.85):
    targets = {u: [a for s, a in links if s == u] for u in nodes}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(scores[u] for u in nodes if not targets[u])
        new = dict.fromkeys(nodes, (1 - damping + damping * idle) / len(nodes))
        for u, authors in targets.items():
            for a in authors:
                new[a] += damping * scores[u] / len(authors)
        scores = new
    return scores


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_match_a_plain_solver(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(60), int(rng.random() ** 3 * 60)) for _ in range(200)]
    links += [(u, 7) for u in range(100, 300)] + [(7, 8), (8, 7), (400, 401), (401, 400), (402, 402)]
    nodes = {n for link in links for n in link} | {500}
    expected = plain_scores(nodes, {(u, a) for u, a in links if u != a})
    graph = spark.createDataFrame([(n,) for n in [*nodes, 7]], "node long"), spark.createDataFrame(links, "source long, target long")
    found = {r.node: r.score for r in page_rank(*graph).collect()}
    assert found == pytest.approx(expected, rel=0.001)
    assert sum(found.values()) == pytest.approx(1)


def test_influence_on_the_archive(spark):
    folder = tables("odd")
    rows = queries.extended_tweets(spark, folder).collect()
    links = {(r.user_id, r.retweeted_user_id) for r in rows if r.is_retweet and r.user_id != r.retweeted_user_id}
    nodes = {r.user_id for r in rows} | {r.retweeted_user_id for r in rows if r.is_retweet}
    found = queries.retweet_influence(spark, folder).collect()
    assert {r.user_id: r.score for r in found} == pytest.approx(plain_scores(nodes, links), rel=0.001)


def test_no_nodes(spark):
    nodes = spark.createDataFrame([], "node long")
    assert page_rank(nodes, spark.createDataFrame([], "source long, target long")).count() == 0
