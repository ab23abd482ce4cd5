"""Core numbers: how densely linked a group each user of the retweet network belongs to.

A node's core number is the largest k for which it lies in a set of nodes that each have k links
within the set.  Every node starts with its number of links.  In each round it takes the largest
k for which k of its neighbours have k or more, until nothing changes; what is left are the
core numbers.  Neighbours are first counted by their values, inside each task, so a node with
millions of links is ordered by few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir


def core_numbers(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, links, core)`` for every distinct ``node`` of ``nodes``.

    ``links`` holds ``(u, v)``; direction, repeats and links to oneself don't count.  Nodes without
    links have core 0.
    """
    checkpoint_dir(nodes.sparkSession)
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    links = links.where("u != v").select(ends).select(F.col("e.u").alias("node"), F.col("e.v").alias("other")).distinct().checkpoint()
    degrees = links.groupBy("node").agg(F.count("*").alias("core")).checkpoint()
    cores, total = degrees, None
    while total != (total := cores.agg(F.sum("core")).first()[0]):  # values only fall
        near = links.join(cores.withColumnRenamed("node", "other"), "other").groupBy("node", "core").count()
        from_highest = Window.partitionBy("node").orderBy(F.desc("core"))
        reached = near.select("node", F.least("core", F.sum("count").over(from_highest)).alias("core"))
        cores = reached.groupBy("node").agg(F.max("core").alias("core")).checkpoint()
    none = F.lit(0).cast("bigint")
    found = nodes.select("node").distinct().join(degrees.withColumnRenamed("core", "links"), "node", "left").join(cores, "node", "left")
    return found.select("node", F.coalesce("links", none).alias("links"), F.coalesce("core", none).alias("core"))


def retweet_cores(extended: DataFrame) -> DataFrame:
    """``(user_id, links, core)`` for every user who tweets or is retweeted."""
    links = extended.where("is_retweet").select(F.col("user_id").alias("u"), F.col("retweeted_user_id").alias("v"))
    nodes = extended.select(F.col("user_id").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    return core_numbers(nodes, links).withColumnRenamed("node", "user_id")
