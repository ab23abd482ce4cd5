"""Ingest: raw archive lines to validated, typed tweet tables.

Each line is parsed exactly once.  :func:`parse_lines` reads it with ``from_json``
against a fixed read schema (only the nine leaves the jobs use), behind a one-element
``explode`` so that Catalyst cannot copy the parse into every filter condition, and
derives the typed fields and the validity flags from that single parse:

* ``valid_basic``: one JSON object with integer ``id``, ``user.id``, ``timestamp_ms``
  and string ``text``, ``user.name``, ``lang``; all present and not null.
* ``valid_extended``: valid_basic, an integer ``user.followers_count``, and, when the
  top-level key ``retweeted_status`` exists, an object value with integer ``id`` and
  ``user.id``.

Everything stays inside Spark's JVM expressions; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.functions.json_fields import at_path, has_top_level_key, json_integer, json_string, parse_object, with_leaves
from tweetflow.schema import BASIC_COLUMNS, EXTENDED_COLUMNS, READ_OPTIONS, READ_SCHEMA

FLATTENED_COLUMNS = [
    "tweet_id",
    "text",
    "user_id",
    "user_name",
    "followers_count",
    "language",
    "timestamp_ms",
    "has_retweet_key",
    "retweeted_tweet_id",
    "retweeted_user_id",
]


def parse_lines(
    lines: DataFrame, rules: str = "extended", integers: dict[str, str] | None = None, strings: dict[str, str] | None = None
) -> DataFrame:
    """Every line with its typed fields and validity flags; no line is dropped.

    Keeps all input columns and adds: tweet_id, text, user_id, user_name,
    followers_count, language, timestamp_ms, has_retweet_key, retweeted_tweet_id,
    retweeted_user_id (NULL wherever the value is absent or of the wrong kind), and the
    flags is_object, retweet_ok, valid_basic, valid_extended.  With ``rules="basic"``
    only the six basic fields, is_object and valid_basic are computed, which spares the
    checks the basic rules do not need.  ``integers`` and ``strings`` name further columns and the
    paths whose integers or strings they hold, such as ``{"reply_to": "in_reply_to_status_id"}`` or
    ``{"copy_text": "retweeted_status.text"}``.
    """
    if rules not in ("basic", "extended"):
        raise ValueError(f"unknown rule set {rules!r}; use 'basic' or 'extended'")
    value, integers, strings = F.col("value"), integers or {}, strings or {}
    schema = with_leaves(READ_SCHEMA, [*integers.values(), *strings.values()])
    parsed = lines.select("*", F.explode(F.array(parse_object(value, schema, READ_OPTIONS))).alias("_j"))
    j = F.col("_j")
    rs = j["retweeted_status"]
    flagged = parsed.select("*", j.isNotNull().alias("is_object"))
    obj = F.col("is_object")

    def field(expr: Column) -> Column:
        # A cut-off line can still yield the fields read before the cut; drop them.
        return F.when(obj, expr)

    fields = [
        field(json_integer(j["id"])).alias("tweet_id"),
        field(json_string(j["text"], value, "text")).alias("text"),
        field(json_integer(j["user"]["id"])).alias("user_id"),
        field(json_string(j["user"]["name"], value, "user.name")).alias("user_name"),
        field(json_string(j["lang"], value, "lang")).alias("language"),
        field(json_integer(j["timestamp_ms"])).alias("timestamp_ms"),
        *[field(json_integer(at_path(j, path))).alias(name) for name, path in integers.items()],
        *[field(json_string(at_path(j, path), value, path)).alias(name) for name, path in strings.items()],
    ]
    if rules == "extended":
        fields += [
            field(json_integer(j["user"]["followers_count"])).alias("followers_count"),
            (obj & has_top_level_key(value, "retweeted_status", rs)).alias("has_retweet_key"),
            field(F.when(rs.isNotNull(), json_integer(rs["id"]))).alias("retweeted_tweet_id"),
            field(F.when(rs.isNotNull(), json_integer(rs["user"]["id"]))).alias("retweeted_user_id"),
        ]
    typed = flagged.select(*[F.col(c) for c in lines.columns], *fields, obj)
    basic_ok = _all_present(BASIC_COLUMNS)
    flags = [(F.col("is_object") & basic_ok).alias("valid_basic")]
    if rules == "extended":
        retweet_ok = ~F.col("has_retweet_key") | (
            F.col("retweeted_tweet_id").isNotNull() & F.col("retweeted_user_id").isNotNull()
        )
        flags += [
            retweet_ok.alias("retweet_ok"),
            (F.col("is_object") & basic_ok & F.col("followers_count").isNotNull() & retweet_ok).alias("valid_extended"),
        ]
    flagged_rows = typed.select("*", *flags)
    # A second one-row inline keeps the typed fields computed once: without it, a later
    # filter on the flags would be pushed below this projection and every check would
    # run twice, once in the filter and once in the projection.
    return flagged_rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in flagged_rows.columns]))))


def _all_present(columns: list[str]) -> Column:
    condition = None
    for name in columns:
        term = F.col(name).isNotNull()
        condition = term if condition is None else condition & term
    return condition


def flatten_fields(lines: DataFrame) -> DataFrame:
    """One row per line: the nine JSON paths as typed nullable columns plus has_retweet_key."""
    parsed = parse_lines(lines)
    return parsed.select(
        "shard",
        "line_no",
        "tweet_id",
        "text",
        "user_id",
        "user_name",
        "followers_count",
        "language",
        "timestamp_ms",
        "has_retweet_key",
        "retweeted_tweet_id",
        "retweeted_user_id",
    )


def line_validity_flags(lines: DataFrame) -> DataFrame:
    """One row per line: whether it is a valid basic and a valid extended tweet."""
    return parse_lines(lines).select("shard", "line_no", "valid_basic", "valid_extended")


def basic_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of a parsed archive valid by the basic rules, as the six basic columns."""
    return parsed.where("valid_basic").select(*(keep or []), *BASIC_COLUMNS)


def extended_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows valid by the extended rules, as the ten extended columns.

    ``is_retweet`` is the presence of the top-level ``retweeted_status`` key; the two
    retweet links are NULL exactly on originals.
    """
    return parsed.where("valid_extended").select(
        *(keep or []),
        "tweet_id",
        "text",
        "user_id",
        "user_name",
        "followers_count",
        "language",
        F.col("has_retweet_key").alias("is_retweet"),
        F.when(F.col("has_retweet_key"), F.col("retweeted_user_id")).alias("retweeted_user_id"),
        F.when(F.col("has_retweet_key"), F.col("retweeted_tweet_id")).alias("retweeted_tweet_id"),
        "timestamp_ms",
    )


def basic_tweets(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six-column basic tweet table; invalid lines are dropped, repeats kept."""
    return basic_rows(parse_lines(lines, rules="basic"), keep)


def extended_tweets(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ten-column extended tweet table with follower counts and retweet links."""
    return extended_rows(parse_lines(lines), keep)


def classify_retweets(lines: DataFrame) -> DataFrame:
    """Basic-valid lines labelled 'original', 'retweet' or 'broken' (bad retweet link)."""
    parsed = parse_lines(lines).where("valid_basic")
    kind = (
        F.when(~F.col("has_retweet_key"), F.lit("original"))
        .when(F.col("retweet_ok"), F.lit("retweet"))
        .otherwise(F.lit("broken"))
    )
    return parsed.select("shard", "line_no", "tweet_id", kind.alias("kind"))


def rejection_reason() -> Column:
    """The first extended rule a parsed line breaks, or NULL for a valid line."""
    required = ["tweet_id", "text", "user_id", "user_name", "followers_count", "language", "timestamp_ms"]
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(~_all_present(required), F.lit("missing_field"))
        .when(~F.col("retweet_ok"), F.lit("bad_retweet"))
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Lines the extended ingest rejects, with the first rule broken and the basic flag."""
    return parsed.where(~F.col("valid_extended")).select(
        "shard", "line_no", "value", rejection_reason().alias("reason"), "valid_basic"
    )


def quarantine_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a valid extended tweet, with its reason."""
    return quarantine_rows(parse_lines(lines))


__all__ = [
    "FLATTENED_COLUMNS",
    "EXTENDED_COLUMNS",
    "parse_lines",
    "flatten_fields",
    "line_validity_flags",
    "basic_rows",
    "extended_rows",
    "basic_tweets",
    "extended_tweets",
    "classify_retweets",
    "rejection_reason",
    "quarantine_rows",
    "quarantine_rejected_lines",
]
