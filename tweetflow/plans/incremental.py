"""Stored results kept current by reading newly arrived shards only: bigram counts and audiences.

Each merge stores what the new shards add, and their names beside it in the same run
(:mod:`tweetflow.sources.runs`), so both count from the same moment.  Merging the same shards again
finds nothing new, and a merge that was stopped half-way is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetflow.operators import bigrams as bg
from tweetflow.operators.filters import originals
from tweetflow.operators.ingest import extended_rows, parse_lines
from tweetflow.sources import runs

# Two to this power are the cells of an author sketch.
SKETCH_SIZE = 14
_SUMMARY = "shard string, language string, authors binary"
_COUNTS = "shard string, w1 string, w2 string, n bigint"


def _new_shards(lines: DataFrame, known: DataFrame) -> list[str]:
    """Names of the shards of ``lines`` not in ``known``; a filter on them reaches the scan."""
    return [row.shard for row in lines.select("shard").distinct().join(known.select("shard").distinct(), "shard", "left_anti").collect()]


def _added(rows: DataFrame) -> DataFrame:
    """Counts of the same pair summed; rows without words name the shards read."""
    return rows.groupBy("shard", "w1", "w2").agg(F.sum("n").alias("n"))


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored count table (w1, w2, n); no rows before the first merge."""
    return _added(runs.read_runs(spark, store, _COUNTS).where("shard IS NULL")).select("w1", "w2", "n")


def merge_new_shards(spark: SparkSession, lines: DataFrame, lang: str, store: str) -> int:
    """Add the bigram counts of those shards of ``lines`` that the store doesn't have.

    Returns the number of shards read.
    """
    names = _new_shards(lines, runs.read_runs(spark, store, _COUNTS).where("shard IS NOT NULL"))
    if names:
        fresh = lines.where(F.col("shard").isin(names))
        counts = bg.count_bigrams(bg.expand_bigrams(originals(extended_rows(parse_lines(fresh)), lang), with_pos=False))
        counts = counts.select(F.lit(None).cast("string").alias("shard"), "w1", "w2", "n")
        read = spark.createDataFrame([(name, None, None, None) for name in names], _COUNTS)
        runs.write_run(counts.unionByName(read), store, runs.next_step(spark, store), _added)
    return len(names)


def summarise_new_shards(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Store a sketch of each language's authors for every shard of ``lines`` that has none yet.

    Shards without any valid tweet are recorded too.  Returns the number of shards read.
    """
    names = _new_shards(lines, runs.read_runs(spark, store, _SUMMARY))
    if names:
        fresh = lines.where(F.col("shard").isin(names))
        authors = extended_rows(parse_lines(fresh), keep=["shard"]).groupBy("shard", "language")
        sketches = authors.agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("authors"))
        read = spark.createDataFrame([(name, None, None) for name in names], _SUMMARY)
        runs.write_run(sketches.unionByName(read), store, runs.next_step(spark, store), lambda rows: rows)
    return len(names)


def audience_growth(spark: SparkSession, store: str) -> DataFrame:
    """``(shard, language, authors_estimate)``: authors up to and with each shard, in the order of shard names.

    Reads the stored sketches only.  An author seen in several shards counts once; the standard
    error is below 1%.
    """
    upto = Window.partitionBy("language").orderBy("shard")
    together = F.hll_union_agg("authors").over(upto)
    return runs.read_runs(spark, store, _SUMMARY).where("language IS NOT NULL").select("shard", "language", F.hll_sketch_estimate(together).alias("authors_estimate"))
