"""What the copies inside retweets add to an archive: whole texts, and tweets never collected.

A retweet line carries the retweeted tweet as it stood at that moment.  The stream cuts long texts
at 140 characters and gives the whole text in a field of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.operators.ingest import extended_rows, parse_lines
from tweetflow.schema import ORIGINAL_COLUMNS

_TEXTS = {
    "own_full": "extended_tweet.full_text",
    "copy_full": "retweeted_status.extended_tweet.full_text",
    "copy_text": "retweeted_status.text",
}
_COPY_STRINGS = {
    "copy_text": "retweeted_status.text",
    "copy_user_name": "retweeted_status.user.name",
    "copy_language": "retweeted_status.lang",
    "copy_created_at": "retweeted_status.created_at",
}
_CREATED_AT = r"^[A-Za-z]{3} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"


def created_at_ms(created_at: Column) -> Column:
    """Epoch milliseconds of a time such as ``Sat May 18 19:04:05 +0000 2030``; NULL for any other text.

    The weekday is not checked against the date.
    """
    return F.unix_millis(F.try_to_timestamp(F.regexp_extract(created_at, _CREATED_AT, 1), F.lit("MMM dd HH:mm:ss xx yyyy")))


def full_texts(lines: DataFrame) -> DataFrame:
    """``(shard, line_no, tweet_id, full_text, restored)`` for every valid extended tweet.

    A retweet gets the words of the tweet it repeats.  ``restored`` tells that the stream had
    given the whole text apart; otherwise ``text`` holds it all.
    """
    rows = extended_rows(parse_lines(lines, strings=_TEXTS), keep=["shard", "line_no", *_TEXTS])
    whole = F.when(F.col("is_retweet"), F.col("copy_full")).otherwise(F.col("own_full"))
    short = F.when(F.col("is_retweet"), F.col("copy_text"))
    return rows.select("shard", "line_no", "tweet_id", F.coalesce(whole, short, "text").alias("full_text"), whole.isNotNull().alias("restored"))


def recovered_tweets(lines: DataFrame) -> DataFrame:
    """Retweeted tweets that no valid line holds itself, as the original columns, one row per id.

    Each comes from one copy: of those with all fields, the one in the latest retweet.  A tweet
    retweeted a million times is reduced to one copy inside each task.
    """
    integers = {"copy_followers_count": "retweeted_status.user.followers_count"}
    parsed = parse_lines(lines, integers=integers, strings=_COPY_STRINGS)
    rows = extended_rows(parsed, keep=["shard", "line_no", *integers, *_COPY_STRINGS])
    copy = {
        "text": F.col("copy_text"),
        "user_id": F.col("retweeted_user_id"),
        "user_name": F.col("copy_user_name"),
        "followers_count": F.col("copy_followers_count"),
        "language": F.col("copy_language"),
        "timestamp_ms": created_at_ms(F.col("copy_created_at")),
    }
    copied = F.struct(*[value.alias(name) for name, value in copy.items()])
    seen = F.struct("timestamp_ms", "shard", "line_no")
    rows = rows.select("tweet_id", "retweeted_tweet_id", copied.alias("copy"), seen.alias("seen"))
    usable = F.col("retweeted_tweet_id").isNotNull()
    for name in copy:
        usable = usable & F.col("copy")[name].isNotNull()

    def tagged(tweet_id: str, copy: Column, seen: Column) -> Column:
        return F.struct(F.col(tweet_id).alias("tweet_id"), copy.alias("copy"), seen.alias("seen"))

    present = tagged("tweet_id", F.lit(None), F.lit(None))
    both = F.array(present, tagged("retweeted_tweet_id", F.col("copy"), F.col("seen")))
    tweets = rows.select(F.inline(F.when(usable, both).otherwise(F.array(present)))).groupBy("tweet_id")
    latest = tweets.agg(F.max_by("copy", "seen").alias("copy"), F.bool_or(F.col("seen").isNull()).alias("present"))
    return latest.where("NOT present").select("tweet_id", "copy.*").select(*ORIGINAL_COLUMNS)
