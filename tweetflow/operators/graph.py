"""Connected components of the retweet graph, as DataFrame joins and aggregations.

Nodes are users; each retweet links the retweeting user with the credited author.  The
components are found with the alternating "large-star" / "small-star" rounds of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is one
``groupBy`` (a combinable ``min``) and one join over the edge list; the number of rounds
grows with the logarithm of the graph size, not with its diameter.  At the end every
node points at the smallest node id of its component.

Scale notes.  A very popular account is one node with millions of edges.  Its minimum
neighbour is found by partial aggregation and checkpointed before its edge list is joined
with it: adaptive execution splits a skewed join only where neither side is an aggregate.
The edge list
is checkpointed every round to the shared checkpoint folder, so the lineage stays short
and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    # For each node u, link every larger neighbour v to the smallest of u and its neighbours.
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient each edge from the larger to the smaller node; link u and its smaller
    # neighbours to the smallest of them.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = oriented.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every node has at most one outgoing edge and every edge points at
    # a root, that is a node without an outgoing edge of its own.
    if not edges.groupBy("u").count().where(F.col("count") > 1).isEmpty():
        return False
    targets = edges.select(F.col("v").alias("u")).distinct()
    return edges.join(targets, "u", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component_id, component_size) for every node.

    ``nodes`` has one column ``node``; ``edges`` has ``u`` and ``v`` (direction, self
    loops and repeats do not matter).  ``component_id`` is the smallest node id of the
    component.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    current = (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    labelled = (
        nodes.distinct()
        .join(parent, "node", "left")
        .select("node", F.coalesce("component_id", "node").alias("component_id"))
        .checkpoint()
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def retweet_components(extended: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size) over users linked by retweets."""
    nodes = extended.select(F.col("user_id").alias("node")).unionByName(
        extended.where(F.col("retweeted_user_id").isNotNull()).select(F.col("retweeted_user_id").alias("node"))
    )
    edges = extended.where(F.col("is_retweet")).select(
        F.col("user_id").alias("u"), F.col("retweeted_user_id").alias("v")
    )
    result = connected_components(nodes, edges)
    return result.select(F.col("node").alias("user_id"), "component_id", "component_size")
