"""Row filters and narrow projections over the typed tweet tables.

All of these are plain ``where``/``select`` steps; Catalyst pushes them down next to the
parse so that no rejected row reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.schema import ORIGINAL_COLUMNS


def in_language(tweets: DataFrame, lang: str) -> DataFrame:
    """Tweets whose language tag equals ``lang`` exactly (case-sensitive, untrimmed)."""
    return tweets.where(F.col("language") == F.lit(lang))


def originals(extended: DataFrame, lang: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Original (non-retweet) extended tweets, optionally of one language only.

    Replies and quotes are originals: only a top-level ``retweeted_status`` makes a retweet.
    """
    rows = extended.where(~F.col("is_retweet"))
    if lang is not None:
        rows = in_language(rows, lang)
    return rows.select(*(keep or []), *ORIGINAL_COLUMNS)


def retweets(extended: DataFrame) -> DataFrame:
    """Retweet rows in every language, repeats and self-retweets kept."""
    return extended.where(F.col("is_retweet"))


def retweet_targets(extended: DataFrame) -> DataFrame:
    """The (retweeted tweet, credited author) of every retweet row, duplicates included."""
    return retweets(extended).select("retweeted_tweet_id", "retweeted_user_id")


def texts(tweets: DataFrame) -> DataFrame:
    """Only the text of each tweet."""
    return tweets.select("text")
