"""Authors over time: sessions of activity, and follower counts at the time of a retweet.

One account may write or be credited in a tenth of all lines, so no step orders all rows of an
author at once.  Time is cut into short slices; rows are ordered within an author's slice only,
and what crosses slices is settled on one row per author and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir

SESSION_GAP_MS = 30 * 60 * 1000
SLICE_MS = 60 * 1000


def _slice(time: str, length: int) -> Column:
    """Number of the slice of ``length`` that holds ``time``; also for times before 1970."""
    return F.expr(f"{time} DIV {length}L - IF({time} % {length}L < 0, 1, 0)")


def author_sessions(tweets: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(user_id, start_ms, end_ms, tweets)``: bursts of each author's rows, with pauses of ``gap_ms`` or more between.

    ``tweets`` counts distinct ids.  Rows in one slice as long as the gap are always in one
    session, so sessions are put together from the first and last times of slices.
    """
    checkpoint_dir(tweets.sparkSession)
    rows = tweets.select("user_id", "tweet_id", "timestamp_ms", _slice("timestamp_ms", gap_ms).alias("slice"))
    seen = rows.groupBy("user_id", "slice", "tweet_id").agg(F.min("timestamp_ms").alias("first"), F.max("timestamp_ms").alias("last")).checkpoint()
    slices = seen.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slice")
    # Without an earlier slice, or with one too far off for 64 bits, a session starts.
    pause = F.try_subtract("first", F.lag("last").over(by_time))
    marked = slices.withColumn("start", F.when(F.coalesce(pause >= gap_ms, F.lit(True)), F.col("first")))
    placed = marked.select("user_id", "slice", "last", F.last("start", ignorenulls=True).over(by_time).alias("start_ms")).checkpoint()
    ends = placed.groupBy("user_id", "start_ms").agg(F.max("last").alias("end_ms"))
    ids = seen.select("user_id", "slice", "tweet_id").join(placed.drop("last"), ["user_id", "slice"])
    counts = ids.groupBy("user_id", "start_ms", "tweet_id").agg(F.lit(1).alias("one")).groupBy("user_id", "start_ms").agg(F.count("*").alias("tweets"))
    return ends.join(counts, ["user_id", "start_ms"]).select("user_id", "start_ms", "end_ms", "tweets")


def followers_at_retweet(tweets: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """For every retweet, the follower count that the credited author had last shown before it.

    ``tweets`` are extended rows with ``shard`` and ``line_no``, of which any by the author shows a
    count.  Of counts shown at one time the largest is taken.  Gives ``shard``, ``line_no``,
    ``tweet_id``, ``retweeted_user_id``, ``author_followers`` and ``shown_at_ms``; the last two
    are null if the author showed none before.
    """
    checkpoint_dir(tweets.sparkSession)
    shown = "struct(user_id AS author, timestamp_ms AS time, followers_count AS followers, NULL AS shard, NULL AS line_no, NULL AS tweet_id)"
    asked = "struct(retweeted_user_id AS author, timestamp_ms AS time, NULL AS followers, shard, line_no, tweet_id)"
    rows = tweets.selectExpr(f"inline(IF(is_retweet, array({asked}, {shown}), array({shown})))").withColumn("slice", _slice("time", slice_ms)).checkpoint()
    count = F.when(F.col("followers").isNotNull(), F.struct("time", "followers"))
    # Retweets come before counts of the same time, which are too late for them.
    by_time = Window.partitionBy("author", "slice").orderBy("time", F.col("followers").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("within", F.last(count, ignorenulls=True).over(by_time)).where("tweet_id IS NOT NULL")
    before = Window.partitionBy("author").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("author", "slice").agg(F.max(count).alias("latest"))
    earlier = slices.select("author", "slice", F.last("latest", ignorenulls=True).over(before).alias("earlier")).where("earlier IS NOT NULL").checkpoint()
    found = within.join(earlier, ["author", "slice"], "left").withColumn("found", F.coalesce("within", "earlier"))
    return found.select(
        "shard", "line_no", "tweet_id", F.col("author").alias("retweeted_user_id"),
        F.col("found.followers").alias("author_followers"), F.col("found.time").alias("shown_at_ms"),
    )
