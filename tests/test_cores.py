"""Core numbers against plain peeling: the least linked node is taken away again and again."""

from __future__ import annotations

import random

import pytest
from frames import tables

from tweetflow.operators.cores import core_numbers
from tweetflow.plans import queries


def peeled(nodes, links):
    near = {n: set() for n in nodes}
    for u, v in links:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    degree, out, k = {n: len(s) for n, s in near.items()}, {}, 0
    left = {n: set(s) for n, s in near.items()}
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        out[node] = (degree[node], k)
        for other in left.pop(node):
            left[other].discard(node)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    links = [(int(rng.random() ** 2 * 50), rng.randrange(50)) for _ in range(250)]
    links += [(100, n) for n in range(101, 160)] + [(n, n + 1) for n in range(200, 210)] + [(300, 300)]
    nodes = {n for link in links for n in link} | {400}
    found = core_numbers(spark.createDataFrame([(n,) for n in [*nodes, 1]], "node long"), spark.createDataFrame(links, "u long, v long"))
    assert {r.node: (r.links, r.core) for r in found.collect()} == peeled(nodes, links)


def test_cores_of_the_archive(spark):
    rows = queries.extended_tweets(spark, tables("odd")).collect()
    links = [(r.user_id, r.retweeted_user_id) for r in rows if r.is_retweet]
    nodes = {r.user_id for r in rows} | {v for _, v in links}
    found = queries.retweet_core(spark, tables("odd")).collect()
    assert {r.user_id: (r.links, r.core) for r in found} == peeled(nodes, links) and len(found) == len(nodes)


def test_no_links(spark):
    nodes, links = spark.createDataFrame([(1,)], "node long"), spark.createDataFrame([], "u long, v long")
    assert [tuple(r) for r in core_numbers(nodes, links).collect()] == [(1, 0, 0)]
    assert core_numbers(nodes.limit(0), links).count() == 0
