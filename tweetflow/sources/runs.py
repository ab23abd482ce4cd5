"""Stored tables that take changes at the cost of the change, not of the table.

Every step adds one run, a folder ``run=<first>-<last>`` that holds its rows only.  When ``FAN``
runs of equal length stand at the end, they are merged into one, so a row is written again only as
often as the number of steps has digits, and few runs are left to read.  A run counts once it is
complete, and a merged run takes the place of those it covers: a stop at any moment loses nothing,
and a step that is repeated replaces itself.  Folders that were merged stay until you clean them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAN = 8
# Steps below 0 hold what a table starts with; they are merged on request only.
START = -1


def live_runs(spark: SparkSession, store: str) -> list[tuple[int, int]]:
    """First and last steps of the complete runs that no longer one covers, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(path(store, "run=*/_SUCCESS")) or []
    names = [re.fullmatch(r"run=(-?\d+)-(\d+|-1)", status.getPath().getParent().getName()) for status in done]
    live = []
    for first, last in sorted(((int(n[1]), int(n[2])) for n in names if n), key=lambda r: (r[0], -r[1])):
        if not live or last > live[-1][1]:
            live.append((first, last))
    return live


def _folder(store: str, run: tuple[int, int]) -> str:
    return f"{store}/run={run[0]}-{run[1]}"


def _read(spark: SparkSession, store: str, runs: list[tuple[int, int]], schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[_folder(store, run) for run in runs]) if runs else spark.createDataFrame([], schema)


def read_runs(spark: SparkSession, store: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all live runs; none if nothing was written yet."""
    return _read(spark, store, live_runs(spark, store), schema)


def next_step(spark: SparkSession, store: str) -> int:
    """The number after the last step written, from 0."""
    return max([last for _, last in live_runs(spark, store)], default=START) + 1


def write_run(rows: DataFrame, store: str, step: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Store the rows of one step.

    ``combine`` makes one run's rows of those of several; it must give the same whether it is
    applied to all of them at once or to some first.
    """
    spark, schema = rows.sparkSession, rows.schema
    rows.write.mode("overwrite").parquet(_folder(store, (step, step)))
    while True:
        last = [run for run in live_runs(spark, store) if run[0] > START][-FAN:]
        if len(last) < FAN or len({b - a for a, b in last}) > 1:
            return
        merge_runs(spark, store, last, schema, combine)


def merge_runs(spark: SparkSession, store: str, runs: list[tuple[int, int]], schema: T.StructType | str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Write neighbouring runs as one.  With all live runs, what the table started with is merged too."""
    merged = combine(_read(spark, store, runs, schema))
    merged.write.mode("overwrite").parquet(_folder(store, (runs[0][0], runs[-1][1])))
