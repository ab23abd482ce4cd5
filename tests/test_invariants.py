"""Invariants that hold whatever the data: sums, bounds, and independence from partitioning."""

from __future__ import annotations

from frames import tables
from pyspark.sql import functions as F

from tweetflow.functions.text import tokenize
from tweetflow.operators import bigrams as bg
from tweetflow.plans import jobs, queries
from tweetflow.sources.archive import read_lines


def test_bigram_counts_sum_to_adjacent_pairs(spark):
    folder = tables("odd")
    originals = queries.originals_in_language(spark, folder, "es")
    pairs = originals.select(F.greatest(F.size(tokenize(F.col("text"))) - 1, F.lit(0)).alias("m")).agg(F.sum("m")).first()[0]
    counted = queries.bigram_counts(spark, folder, "es").agg(F.sum("n")).first()[0]
    assert pairs == counted


def test_tweet_counts_never_exceed_author_totals(spark):
    rows = queries.with_user_totals(spark, tables("odd")).collect()
    assert rows and all(r.tweet_retweets <= r.user_retweets for r in rows)
    per_author = {}
    for r in rows:
        per_author[r.retweeted_user_id] = per_author.get(r.retweeted_user_id, 0) + r.tweet_retweets
    assert all(per_author[r.retweeted_user_id] == r.user_retweets for r in rows)


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables("sf0.01")
    lines = read_lines(spark, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for input_parts, shuffle_parts in [(1, 1), (3, 5), (17, 23)]:
            spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
            spread = lines.repartition(input_parts)
            results.append(
                (
                    [tuple(r) for r in jobs.top_bigrams(spread, "es").orderBy("rank").collect()],
                    [tuple(r) for r in jobs.most_retweeted(spread).orderBy("rank").collect()],
                    sorted(tuple(r) for r in bg.bigram_totals(queries.originals_in_language(spark, folder, "fr")).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
