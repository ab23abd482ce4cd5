"""One-row-per-tweet tables: removing repeated deliveries, cleaning the stored archive,
and merging newly ingested tweets into it.

All choices of "the current row" are ``max_by``/``min_by`` aggregates over a struct that
spells out the preference order, so they are combinable (a tweet delivered a thousand
times is reduced inside each task before the shuffle) and deterministic: the struct
ends with every remaining column, so even full ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetflow.functions.json_fields import json_integer, parse_object
from tweetflow.schema import ARCHIVE_COLUMNS, EXTENDED_COLUMNS, READ_OPTIONS

_STATUS = T.StructType().add("id", T.StringType())
_NOTICE_SCHEMA = T.StructType().add("delete", T.StructType().add("status", _STATUS))


def first_delivery(tweets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per tweet_id: the row with the smallest (shard, line_no)."""
    columns = columns or [c for c in tweets.columns if c != "tweet_id"]
    best = tweets.groupBy("tweet_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct("shard", "line_no")).alias("row")
    )
    return best.select("tweet_id", *[F.col("row")[c].alias(c) for c in columns])


def latest_rows(archive: DataFrame, source_rank: str | None = None) -> DataFrame:
    """One row per tweet_id: latest ingested_at, then (optionally) highest
    ``source_rank``, then largest followers_count, then the remaining columns."""
    others = [c for c in ARCHIVE_COLUMNS if c not in ("tweet_id", "ingested_at", "followers_count")]
    preference = [F.col("ingested_at")]
    if source_rank:
        preference.append(F.col(source_rank))
    preference += [F.col("followers_count")] + [F.col(c) for c in others]
    payload = [c for c in ARCHIVE_COLUMNS if c != "tweet_id"]
    best = archive.groupBy("tweet_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*preference)).alias("row")
    )
    return best.select("tweet_id", *[F.col("row")[c].alias(c) for c in payload])


def merge_into_archive(archive: DataFrame, new_tweets: DataFrame, run_time) -> DataFrame:
    """The archive after upserting ``new_tweets`` (extended rows) ingested at ``run_time``.

    For each id the latest ingested_at wins; on a tie a new row beats a stored one, then
    the larger follower count wins.  Exact repeats collapse, ids only in the archive are
    kept, and merging the same rows at the same run time again changes nothing.
    """
    stored = archive.select(*ARCHIVE_COLUMNS, F.lit(0).alias("_source"))
    incoming = new_tweets.select(
        *EXTENDED_COLUMNS, F.lit(run_time).cast("timestamp").alias("ingested_at"), F.lit(1).alias("_source")
    )
    return latest_rows(stored.unionByName(incoming), source_rank="_source")


def deleted_tweet_ids(lines: DataFrame) -> DataFrame:
    """Distinct ``deleted_id`` of the deletion notices among raw lines."""
    notice = parse_object(F.col("value"), _NOTICE_SCHEMA, READ_OPTIONS)
    named = lines.select(F.explode(F.array(notice)).alias("notice"))
    ids = named.select(json_integer(F.col("notice.delete.status.id")).alias("deleted_id"))
    return ids.where("deleted_id IS NOT NULL").distinct()


def without_deleted(archive: DataFrame, deleted: DataFrame) -> DataFrame:
    """Rows of ``archive`` that neither are a deleted tweet nor a retweet of one.

    The ids are checkpointed: joined with a plain table, a much retweeted tweet's rows can be
    split over tasks.
    """
    deleted = deleted.checkpoint()
    for column in ("tweet_id", "retweeted_tweet_id"):
        archive = archive.join(deleted, F.col(column) == F.col("deleted_id"), "left_anti")
    return archive


def reconciled(tweets: DataFrame, archive: DataFrame) -> DataFrame:
    """Per tweet id, its rows in ``tweets`` and in ``archive``, and whether any two agree.

    ``status`` is ``not_stored``, ``only_stored``, ``equal`` (a row on either side is the same in
    every typed column) or ``different``.
    """
    sides = [df.select(*EXTENDED_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b")) for df, a, b in ((tweets, 1, 0), (archive, 0, 1))]
    same = sides[0].unionByName(sides[1]).groupBy(*EXTENDED_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = same.groupBy("tweet_id").agg(
        F.sum("a").alias("line_rows"), F.sum("b").alias("archive_rows"), F.max(F.expr("a > 0 AND b > 0")).alias("agree")
    )
    status = F.when(F.col("archive_rows") == 0, "not_stored").when(F.col("line_rows") == 0, "only_stored").when(F.col("agree"), "equal")
    return counts.select("tweet_id", "line_rows", "archive_rows", status.otherwise("different").alias("status"))
