"""Schemas of the raw archive, the typed tweet tables and the export formats."""

from __future__ import annotations

from pyspark.sql import types as T

# Layout of an archive of raw stream lines: the shard (file) a line was written to, its
# 1-based position inside that shard, and the line exactly as received.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# Read schema for one raw line.  Every leaf is read as a string: a quoted integer such
# as "timestamp_ms":"1526146518305" would read as NULL through a BIGINT leaf, and ids
# above 2^53 must never pass through a double.  Leaves are typed afterwards.
READ_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("followers_count", T.StringType()),
                ]
            ),
        ),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
                ]
            ),
        ),
    ]
)

# Strict JSON: no single-quoted strings, no NaN or Infinity; anything else sets the
# corrupt-record field.
READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

BASIC_COLUMNS = ["tweet_id", "text", "user_id", "user_name", "language", "timestamp_ms"]

EXTENDED_COLUMNS = [
    "tweet_id",
    "text",
    "user_id",
    "user_name",
    "followers_count",
    "language",
    "is_retweet",
    "retweeted_user_id",
    "retweeted_tweet_id",
    "timestamp_ms",
]

ORIGINAL_COLUMNS = [
    "tweet_id",
    "text",
    "user_id",
    "user_name",
    "followers_count",
    "language",
    "timestamp_ms",
]

ARCHIVE_COLUMNS = EXTENDED_COLUMNS + ["ingested_at"]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("retweeted_user_id", T.LongType()),
        T.StructField("retweeted_tweet_id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

EXTENDED_SCHEMA = T.StructType(ARCHIVE_SCHEMA.fields[:-1])

# The typed table of extended tweets with the shard and line that each came from.
INGESTED_SCHEMA = T.StructType([*LINES_SCHEMA.fields[:2], *EXTENDED_SCHEMA.fields])

# Export key names, in output order, for the basic and the extended tweet.
BASIC_EXPORT_KEYS = [
    ("tweetId", "tweet_id"),
    ("text", "text"),
    ("userId", "user_id"),
    ("userName", "user_name"),
    ("language", "language"),
    ("timestampMs", "timestamp_ms"),
]

EXTENDED_EXPORT_KEYS = [
    ("tweetId", "tweet_id"),
    ("text", "text"),
    ("userId", "user_id"),
    ("userName", "user_name"),
    ("followersCount", "followers_count"),
    ("language", "language"),
    ("isRetweeted", "is_retweet"),
    ("retweetedUserId", "retweeted_user_id"),
    ("retweetedTweetId", "retweeted_tweet_id"),
    ("timestampMs", "timestamp_ms"),
]

BASIC_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("tweetId", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("userId", T.LongType()),
        T.StructField("userName", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("timestampMs", T.LongType()),
    ]
)
