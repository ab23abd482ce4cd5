"""Connected components, the language model, distributed ranking and the archive merge."""

from __future__ import annotations

from frames import tables
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tweetflow.operators.graph import connected_components
from tweetflow.operators.ranking import global_rank
from tweetflow.plans import queries


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # A chain, a star, a cycle, an isolated node, self loops and repeated edges.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 130)]
    edges += [(200, 201), (201, 202), (202, 200), (300, 300), (5, 4), (5, 4)]
    nodes = sorted({x for e in edges for x in e} | {400})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "u bigint, v bigint"),
    ).collect()
    expected = _union_find(nodes, [e for e in edges if e[0] != e[1]])
    assert {r.node: (r.component_id, r.component_size) for r in got} == expected


def test_retweet_components_on_archive(spark):
    folder = tables("sf0.001")
    rows = queries.extended_tweets(spark, folder).collect()
    nodes = {r.user_id for r in rows} | {r.retweeted_user_id for r in rows if r.retweeted_user_id is not None}
    edges = [(r.user_id, r.retweeted_user_id) for r in rows if r.is_retweet and r.user_id != r.retweeted_user_id]
    got = queries.retweet_network_components(spark, folder).collect()
    assert {r.user_id: (r.component_id, r.component_size) for r in got} == _union_find(nodes, edges)


def test_language_model_accuracy_and_held_out_rows(spark):
    folder = tables("sf0.01")
    first = queries.language_id_model(spark, folder).collect()
    assert first
    accuracy = sum(r.language == r.predicted for r in first) / len(first)
    assert accuracy >= 0.9, accuracy
    extended = queries.extended_tweets(spark, folder)
    held_out = extended.where("not is_retweet and language in ('es','en','fr') and timestamp_ms % 10 = 0").count()
    assert len(first) == held_out
    again = queries.language_id_model(spark, folder).collect()
    assert sorted(first) == sorted(again)


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"), (F.col("id") % 13).alias("g")).repartition(9)
    order = [F.col("g").desc(), F.col("x").asc()]
    got = [(r.rank, r.x) for r in global_rank(df, order).collect()]
    expected = [(r.rank, r.x) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "x").collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_global_rank_over_many_partitions(spark, adaptive):
    n = 400_000
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(n).select((F.col("id") * 7919 % n).alias("x"), F.lit("some text to make rows wider").alias("t"))
        ranked = global_rank(df.repartition(8), [F.col("x").desc()])
        assert ranked.count() == n
        assert ranked.where(F.col("rank") != n - F.col("x")).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_merge_is_idempotent(spark, out_dir):
    import os

    from tweetflow.operators.ingest import extended_tweets
    from tweetflow.operators.tables import merge_into_archive
    from tweetflow.sources.archive import read_lines, read_table

    folder = tables("odd")
    archive = read_table(spark, folder, "tweet_archive")
    new = extended_tweets(read_lines(spark, folder))
    once = merge_into_archive(archive, new, "2030-05-19 03:00:00")
    path = os.path.join(out_dir, "v1")
    once.write.parquet(path)
    twice = merge_into_archive(spark.read.parquet(path), new, "2030-05-19 03:00:00")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("tweet_id").distinct().count()
