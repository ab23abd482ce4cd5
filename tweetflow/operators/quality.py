"""Ingest quality and volume reports: per shard, per language, per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.operators.bigrams import hour_start


def line_digest(value_column: str = "value"):
    """A 128-bit digest standing for a line's bytes when lines are compared for equality.

    Grouping on the digest instead of the line keeps a shuffle at 16 bytes per line
    rather than the whole line.
    """
    return F.unhex(F.md5(F.col(value_column)))


def _count_if(condition) -> F.Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def quality_by_shard(parsed: DataFrame) -> DataFrame:
    """Per shard: lines, valid_basic, valid_extended, retweets, not_object, repeated.

    ``repeated`` counts lines whose value equals that of an earlier line (smaller shard,
    then line_no) anywhere in the archive.  Each distinct value has exactly one first
    line, so repeated = lines - first occurrences in the shard.  One read: counts are
    first combined per (value digest, shard); a window over each digest, holding at most
    one row per shard, marks the shard of the first occurrence; a last aggregation sums
    per shard.
    """
    per_value = parsed.groupBy(line_digest().alias("digest"), "shard").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("valid_basic")).alias("valid_basic"),
        _count_if(F.col("valid_extended")).alias("valid_extended"),
        _count_if(F.col("valid_extended") & F.col("has_retweet_key")).alias("retweets"),
        _count_if(~F.col("is_object")).alias("not_object"),
        F.min("line_no").alias("first_line"),
    )
    first_here = F.min(F.struct("shard", "first_line")).over(Window.partitionBy("digest"))["shard"] == F.col("shard")
    marked = per_value.select("*", F.when(first_here, 1).otherwise(0).alias("first_lines"))
    totals = marked.groupBy("shard").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["lines", "valid_basic", "valid_extended", "retweets", "not_object"]],
        F.sum("first_lines").alias("first_lines"),
    )
    return totals.select(
        "shard",
        "lines",
        "valid_basic",
        "valid_extended",
        "retweets",
        "not_object",
        (F.col("lines") - F.col("first_lines")).cast("bigint").alias("repeated"),
    )


def repeated_tweet_ids(basic_with_lines: DataFrame) -> DataFrame:
    """Tweet ids carried by two or more valid lines, with copies, whether all those lines
    are byte-identical, and the first (shard, line_no) among them."""
    digest = line_digest()
    grouped = basic_with_lines.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(digest) == F.max(digest)).alias("identical_lines"),
        F.min(F.struct("shard", "line_no")).alias("first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "tweet_id",
        "copies",
        "identical_lines",
        F.col("first.shard").alias("first_shard"),
        F.col("first.line_no").alias("first_line_no"),
    )


def language_tweet_counts(basic: DataFrame) -> DataFrame:
    """Rows per exact language value."""
    return basic.groupBy("language").agg(F.count(F.lit(1)).alias("tweets"))


def language_counts_by_kind(extended: DataFrame) -> DataFrame:
    """Per language: original rows, retweet rows and distinct authors."""
    return extended.groupBy("language").agg(
        _count_if(~F.col("is_retweet")).alias("originals"),
        _count_if(F.col("is_retweet")).alias("retweets"),
        F.count_distinct("user_id").alias("authors"),
    )


def hourly_by_language(extended: DataFrame) -> DataFrame:
    """Per event hour (UTC, from timestamp_ms) and language: originals and retweets."""
    return extended.groupBy(hour_start().alias("hour_start"), "language").agg(
        _count_if(~F.col("is_retweet")).alias("originals"),
        _count_if(F.col("is_retweet")).alias("retweets"),
    )
