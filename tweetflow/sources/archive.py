"""Reading the raw archive and the stored tables.

The archive is a table of raw stream lines ``(shard, line_no, value)``: the shard is the
file a collector wrote the line to, ``line_no`` its 1-based position there.  It is read
as Parquet, so a shard selection becomes a filter pushed into the scan (and a partition
filter when the table is partitioned by shard).  Raw newline-delimited files, gzipped
or not, can be turned into the same layout with :func:`read_text_archive`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetflow.session import checkpoint_dir


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet written by a job, which may have had nothing to write yet: then there are no rows."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def split_shard_list(shards: str | Iterable[str] | None) -> list[str]:
    """Shard names or prefixes from a comma-separated string or an iterable, repeats removed."""
    if shards is None:
        return []
    items = shards.split(",") if isinstance(shards, str) else list(shards)
    seen: dict[str, None] = {}
    for item in items:
        item = item.strip()
        if item:
            seen.setdefault(item, None)
    return list(seen)


def select_shards(lines: DataFrame, shards: str | Iterable[str] | None) -> DataFrame:
    """Keep the lines of the named shards; a name also selects every shard it prefixes.

    ``None`` keeps every shard.  A name given twice selects its lines once, and a name
    matching nothing adds nothing.  ``startswith`` and ``=`` are pushed into the scan.
    """
    names = split_shard_list(shards)
    if shards is None:
        return lines
    if not names:
        return lines.where(F.lit(False))
    condition = None
    for name in names:
        term = F.col("shard").startswith(name)
        condition = term if condition is None else condition | term
    return lines.where(condition)


def read_lines(spark: SparkSession, tables_dir: str, shards: str | Iterable[str] | None = None) -> DataFrame:
    """The raw archive ``(shard, line_no, value)``, optionally restricted to some shards."""
    lines = read_table(spark, tables_dir, "tweet_lines").select("shard", "line_no", "value")
    return select_shards(lines, shards)


def read_text_archive(spark: SparkSession, paths: str | list[str], line_numbers: bool = True) -> DataFrame:
    """Raw newline-delimited files (plain or compressed) as ``(shard, line_no, value)``.

    ``paths`` is a path, glob, folder, a comma-separated list or a list of these.  The
    shard is the file path.  With ``line_numbers`` each line gets its 1-based position in
    its file; otherwise ``line_no`` is NULL and the files are read in a single pass.
    """
    if isinstance(paths, str):
        paths = [p.strip() for p in paths.split(",") if p.strip()]
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )
    if not line_numbers:
        return raw.select("shard", F.lit(None).cast("bigint").alias("line_no"), "value")
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """``(shard, line_no, value)`` from lines as scanned: ``(shard, block_start, value)``.

    Numbering shuffles no line.  A first scan counts the lines of every file split; the
    running total of those counts over the splits of a file, in byte order, gives each
    split's first line number; a second scan adds the line's position inside its split.
    The split table has one row per split with a hash for the path, about 32 bytes, and is
    broadcast: at 128 MB per split that is a quarter of a megabyte for each TB of input.
    """
    # Within a task rows keep their order, so the lines of one split have consecutive
    # ``seq`` values; both scans plan the same splits and give the same values.
    checkpoint_dir(raw.sparkSession)
    raw = raw.withColumn("seq", F.monotonically_increasing_id()).withColumn("file", F.xxhash64("shard"))
    splits = raw.groupBy("file", "block_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq")
    )
    before = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first_seq")
    offsets = splits.select("file", "block_start", offset.alias("offset")).checkpoint()
    numbered = raw.join(F.broadcast(offsets), ["file", "block_start"])
    return numbered.select("shard", (F.col("offset") + F.col("seq") + 1).cast("bigint").alias("line_no"), "value")
