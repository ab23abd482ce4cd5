"""Approximate answers in one pass: distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): each task keeps
a fixed-size register array per group and the arrays are merged, so memory and shuffle
do not grow with the number of distinct values.

Heavy hitters use mergeable frequency summaries.  Every task counts the keys of its own
rows and keeps only its ``capacity`` most frequent ones.  A key left out of a task's
summary occurs at most N_i / (capacity + 1) times in that task (N_i rows), because
``capacity`` kept keys each occur at least as often.  Summing the summaries therefore
underestimates every key by at most N / (capacity + 1) in total.  Only the summaries,
never the rows, are shuffled: at most ``capacity`` rows per task.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_per_group(df: DataFrame, group: str, value, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``value`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def summary_capacity(relative_error: float) -> int:
    """Keys each task keeps so that the total undercount stays below ``relative_error * N``.

    Twice the bare minimum, to stay clear of the bound.
    """
    return 2 * math.ceil(1.0 / relative_error)


def _top_counts(keys: list[str], capacity: int):
    def summarise(batches):
        counts: Counter = Counter()
        for batch in batches:
            # Adding a batch costs as much as the batch has keys, however many there are so far.
            counts.update(batch.groupby(keys, dropna=False, sort=False).size().to_dict())
        if not counts:
            return
        top = pd.DataFrame([[*(k if len(keys) > 1 else [k]), n] for k, n in counts.most_common(capacity)], columns=[*keys, "n"])
        top["n"] = top["n"].astype("int64")
        yield top

    return summarise


def heavy_hitters(df: DataFrame, keys: list[str], k: int, relative_error: float = 0.001) -> DataFrame:
    """The k keys with the largest estimated counts, estimates within ``relative_error * N``.

    Output: the key columns and ``n_estimate`` (a lower bound of the true count).  With
    c the k-th largest true count and e = relative_error * N, every key counted more than
    c + 2e is returned and none counted less than c - 2e.
    """
    capacity = summary_capacity(relative_error)
    key_fields = [df.schema[c] for c in keys]
    out_schema = T.StructType([*key_fields, T.StructField("n", T.LongType())])
    summaries = df.select(*keys).mapInPandas(_top_counts(keys, capacity), out_schema)
    merged = summaries.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n_estimate"))
    return merged.orderBy(F.col("n_estimate").desc(), *[F.col(c).asc() for c in keys]).limit(k)


__all__ = ["approx_distinct_per_group", "heavy_hitters", "summary_capacity"]
