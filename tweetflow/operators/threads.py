"""Conversations: the start and the depth of every tweet in its thread of replies.

Replies point at their parents.  In each round every pointer takes over the pointer it leads
to, so it reaches twice as far, and a thread of n replies needs about log2(n) rounds.  A
pointer is finished when it leads to a tweet without a parent.  Tweets on every smaller depth
lie between a tweet and its thread's start, so some pointer finishes in each round; those
left over when none does lead into loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir


def thread_starts(parents: DataFrame) -> DataFrame:
    """``(node, root, depth)`` for every row of ``parents``, which holds ``(node, parent)``.

    ``node`` is unique and has a parent, which may itself be a node.  ``root`` is the first node
    up the chain that has no parent, ``depth`` the number of steps to it; both are null where
    the chain ends in a loop.  Each round is checkpointed and joins plain tables, so the many
    replies to one tweet can be split over tasks.
    """
    checkpoint_dir(parents.sparkSession)
    waiting = parents.select("node", F.col("parent").alias("root"), F.lit(1).cast("bigint").alias("depth")).checkpoint()
    finished, left = waiting.limit(0), waiting.count()
    while left:
        ahead = finished.withColumn("ends", F.lit(True)).unionByName(waiting.withColumn("ends", F.lit(False)))
        ahead = ahead.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "ends")
        moved = waiting.join(ahead, "root", "left").select(
            "node",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("ends"),
        )
        moved = moved.checkpoint()
        finished = finished.unionByName(moved.where("ends").drop("ends"))
        waiting, before = moved.where("NOT ends").drop("ends"), left
        left = waiting.count()
        if left == before:
            break
    nothing = F.lit(None).cast("bigint")
    return finished.unionByName(waiting.select("node", nothing.alias("root"), nothing.alias("depth")))


def conversation_threads(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, root_id, depth, thread_size)`` for tweets with ``tweet_id`` and ``reply_to``.

    Each ``tweet_id`` occurs once.  A reply to a tweet that is not among them starts a thread, as
    does a tweet that replies to nothing.  ``thread_size`` counts the tweets with the same start.
    Where replies form a loop, the last three columns are null.
    """
    checkpoint_dir(tweets.sparkSession)
    tweets = tweets.select("tweet_id", "reply_to").checkpoint()
    known = tweets.select(F.col("tweet_id").alias("reply_to"))
    replies = tweets.where("reply_to IS NOT NULL").join(known, "reply_to", "left_semi")
    chains = thread_starts(replies.select(F.col("tweet_id").alias("node"), F.col("reply_to").alias("parent")))
    chains = chains.withColumnRenamed("node", "tweet_id").checkpoint()
    starts = tweets.join(chains, "tweet_id", "left_anti").select("tweet_id", F.col("tweet_id").alias("root"), F.lit(0).cast("bigint").alias("depth"))
    placed = starts.unionByName(chains.where("root IS NOT NULL")).withColumnRenamed("root", "root_id").checkpoint()
    sizes = placed.groupBy("root_id").agg(F.count("*").alias("thread_size")).checkpoint()
    sized = placed.join(sizes, "root_id").select("tweet_id", "root_id", "depth", "thread_size")
    loops = chains.where("root IS NULL").select("tweet_id", F.col("root").alias("root_id"), "depth", F.col("depth").alias("thread_size"))
    return sized.unionByName(loops)
