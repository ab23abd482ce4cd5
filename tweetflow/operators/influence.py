"""Influence in the retweet network: PageRank as joins and sums.

A user passes their score on to the authors they retweet, in equal parts.  Up to a common
factor, the scores are x = 1 + d * (what is passed on to each user), and dividing by their sum
also shares out the scores of users who retweet nobody.  Each round passes on only what the
last one added.  Most users are never retweeted, so they take part in the first round only.

What is still to come is bounded: if no user gained more than g in a round, every score
is at most 1 / (1 - g) times what it is now.  The rounds end when that is close enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """``(node, score)`` for every distinct ``node`` of ``nodes``; the scores sum to 1.

    ``links`` holds ``(source, target)``; both must be nodes, repeats and links to oneself don't
    count.  Every score is within the relative ``error`` of the exact one.  A node with very
    many links is no single task: what it receives is summed in each task first, and joins are
    between checkpointed tables, whose partitions can be split.
    """
    checkpoint_dir(nodes.sparkSession)
    links = links.select("source", "target").where("source != target").distinct().checkpoint()
    counts = links.groupBy("source").agg(F.count("*").alias("links")).checkpoint()
    shares = links.join(counts, "source").select("source", "target", (F.lit(damping) / F.col("links")).alias("share")).checkpoint()
    gains = [nodes.select("node").distinct().withColumn("gain", F.lit(1.0)).checkpoint()]
    while True:
        passed = shares.join(gains[-1].withColumnRenamed("node", "source"), "source").groupBy(F.col("target").alias("node"))
        gains.append(passed.agg(F.sum(F.col("gain") * F.col("share")).alias("gain")).checkpoint())
        most = gains[-1].agg(F.max("gain")).first()[0] or 0.0
        # Half of the error for a score, half for the sum that it is divided by.
        if most <= error / 2 / (1 + error):
            break
    total = gains[0]
    for part in gains[1:]:
        total = total.unionByName(part)
    scores = total.groupBy("node").agg(F.sum("gain").alias("score")).checkpoint()
    whole = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(whole)).alias("score"))


def retweet_influence(extended: DataFrame) -> DataFrame:
    """``(user_id, score)``: the influence of every user who tweets or is retweeted."""
    links = extended.where("is_retweet").select(F.col("user_id").alias("source"), F.col("retweeted_user_id").alias("target"))
    nodes = extended.select(F.col("user_id").alias("node")).unionByName(links.select(F.col("target").alias("node")))
    return page_rank(nodes, links).withColumnRenamed("node", "user_id")
