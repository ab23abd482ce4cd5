"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, limit: int, where: Column | None = None) -> DataFrame:
    """At most ``limit`` labelled rows, chosen by a hash of ``doc_id``: the same ones on every run.

    Marked for broadcast; ``limit`` bounds its size whatever the size of the table.
    """
    rows = labels.where("doc_id IS NOT NULL")
    if where is not None:
        rows = rows.where(where)
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(limit))
