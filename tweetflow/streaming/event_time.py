"""Stream jobs that remember tweets for a limited time: first deliveries, and retweets with their tweets.

Both follow the time of the tweets, not of their arrival.  The watermark trails the latest time
seen by the allowed lateness; what lies behind it is late and may be left out, and state that
nothing on time can need any more is dropped.  Results are appended through Spark's file sink,
which writes each batch once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetflow.operators.bigrams import TIMESTAMP_RANGE_MS
from tweetflow.operators.ingest import extended_rows, parse_lines
from tweetflow.schema import EXTENDED_COLUMNS


def _possible(lines: DataFrame) -> DataFrame:
    """Valid tweets without those of impossible times, which would end all waiting."""
    return extended_rows(parse_lines(lines)).where(F.col("timestamp_ms").between(*TIMESTAMP_RANGE_MS))


def _timed(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("time", F.timestamp_millis("timestamp_ms"))


def _append(rows: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def distinct_tweets_stream(lines: DataFrame, output_dir: str, checkpoint: str, lateness: str = "4 hours", trigger=None) -> StreamingQuery:
    """Append each tweet once to the typed table, however often it is delivered.

    An id is remembered for ``lateness`` after its tweet's time, so rows with one id are at least
    that far apart in time.  A tweet whose every delivery is late may be missing.
    """
    first = _timed(_possible(lines)).withWatermark("time", lateness).dropDuplicatesWithinWatermark(["tweet_id"])
    return _append(first.select(*EXTENDED_COLUMNS), output_dir, checkpoint, trigger)


def retweet_delay_stream(
    lines: DataFrame, output_dir: str, checkpoint: str, longest: str = "24 hours", lateness: str = "4 hours", trigger=None
) -> StreamingQuery:
    """Append ``(retweet_id, tweet_id, retweeted_at_ms, delay_ms)`` for retweets up to ``longest`` after their tweet.

    Either may arrive first.  Repeated lines add nothing: each side drops them before the join.
    Retweets wait for as long as their tweet can still arrive on time, tweets for ``longest`` more.
    """
    # Both sides read the same shuffled ids and times, so lines are parsed once.  The one-row inline
    # keeps the filter of one side out of what they share.
    shared = _possible(lines).select("tweet_id", "retweeted_tweet_id", "timestamp_ms", "is_retweet").repartition("tweet_id")
    tweets = _timed(shared.select(F.inline(F.array(F.struct(*shared.columns))))).withWatermark("time", lateness)
    retweets = tweets.where("is_retweet").select(
        F.col("tweet_id").alias("retweet_id"), F.col("retweeted_tweet_id").alias("target"), F.col("timestamp_ms").alias("retweeted_at_ms"), F.col("time").alias("retweeted_at")
    )
    retweets = retweets.dropDuplicates(["retweet_id", "target", "retweeted_at_ms", "retweeted_at"])
    originals = tweets.select("tweet_id", "timestamp_ms", "time").dropDuplicates(["tweet_id", "timestamp_ms", "time"])
    pair = F.expr(f"target = tweet_id AND retweeted_at >= time AND retweeted_at <= time + INTERVAL {longest}")
    matched = retweets.join(originals, pair)
    return _append(
        matched.select("retweet_id", "tweet_id", "retweeted_at_ms", (F.col("retweeted_at_ms") - F.col("timestamp_ms")).alias("delay_ms")),
        output_dir, checkpoint, trigger,
    )
