"""Connected components by repeated contraction, with DataFrame operations only.

In every round each node points to the neighbour (or itself) with the smallest hash, chains
of pointers are shortened, and the links are rewritten between the nodes pointed to.  The
hash changes per round, so pointer chains stay short whatever the order of the ids, and the
remaining graph shrinks by a constant factor.  A node with very many links is no hot key:
the choice of pointer is combined inside each task, and the joins read written tables on
both sides, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.storage import stored


def _follow(pointers: DataFrame) -> DataFrame:
    """Each node's pointer, followed one step further."""
    onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return pointers.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))


def _by_hash(column: str, salt: int) -> Column:
    return F.struct(F.xxhash64(column, F.lit(salt)).alias("h"), F.col(column).alias("node"))


def _either_way(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, smaller end first, written to the shared folder."""
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return stored(links.distinct(), "links")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that a link between two different nodes touches.

    The component is the smallest node in it.  Links may repeat, run either way or join a
    node to itself; links with a null end are ignored.  No links give an empty table.
    """
    links = _either_way(links.select(F.col(a).alias("a"), F.col(b).alias("b")))
    rounds: list[DataFrame] = []
    while not rounds or not links.isEmpty():
        salt = len(rounds)
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        nearest = links.select(ends.alias("e")).select("e.a", "e.b").groupBy("a").agg(F.min(_by_hash("b", salt)).alias("near"))
        pointers = nearest.select(F.col("a").alias("node"), F.least("near", _by_hash("a", salt))["node"].alias("to"))
        pointers = stored(_follow(stored(pointers, "pointers")), "pointers")
        pointers = stored(_follow(pointers), "pointers")
        rounds.append(pointers)
        for end in ("a", "b"):
            moved = pointers.select(F.col("node").alias(end), F.col("to").alias("moved"))
            links = links.join(moved, end).drop(end).withColumnRenamed("moved", end)
        links = _either_way(links)
    roots = rounds[0]
    for pointers in rounds[1:]:
        onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        roots = roots.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    roots = stored(roots, "roots")
    least = stored(roots.groupBy("to").agg(F.min("node").alias("component")), "roots")
    return roots.join(least, "to").select("node", "component")
