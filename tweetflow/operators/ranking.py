"""Ranking helpers that stay distributed.

``orderBy(...).limit(k)`` is a top-k (``TakeOrderedAndProject``): each task keeps its k
best rows and only those are merged.  A complete ranking with no cut-off is different:
a window over the whole table would pull every row into one task.  :func:`global_rank`
instead sorts with range partitioning and numbers the rows from per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1, 2, 3, ... in ``order`` (which must be a total order).

    The sort range-partitions the rows; inside each sorted partition
    ``monotonically_increasing_id`` holds (partition index, position).  The numbered rows
    are checkpointed (this needs ``spark.checkpoint.dir``), and both the partition sizes and
    the ranks are taken from that one copy: sorting again could place the partition
    boundaries differently.  The offsets have one row per partition of the sort, a count set
    by the session and not by the data, so they are broadcast.
    """
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    ranked = ids.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_pos") + 1)
    return ranked.drop("_mid", "_part", "_pos", "_offset").orderBy(name)
