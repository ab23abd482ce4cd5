"""Lines and values at the edge of the rules, with results worked out by hand.  All are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import lines_frame
from pyspark.sql import functions as F

from tweetflow.operators import ingest, quality, sketches
from tweetflow.operators.bigrams import hour_start

TWEET = '{"id":1,"text":"TEXT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"1905357700123"}'


@pytest.mark.parametrize(
    "line,valid",
    [
        (TWEET, True),
        (" \t" + TWEET + " ", True),
        (TWEET + " xyz", False),
        (TWEET + TWEET, False),
        (TWEET + "," + TWEET, False),
        (TWEET + "}", False),
        (TWEET + "]}", False),
        ("[" + TWEET + "]", False),
        (TWEET[:-1], False),
        (TWEET.replace('"1905357700123"', '"12\\n"'), False),
        (TWEET.replace("TEXT", "12"), True),
        (TWEET.replace("TEXT", "12")[:-1] + ',"lang":"es"}', True),
        (TWEET.replace("TEXT", "true"), True),
        (TWEET.replace("TEXT", "[1]"), True),
        (TWEET.replace("TEXT", "{}"), True),
        (TWEET.replace('"TEXT"', "12"), False),
        (TWEET.replace('"TEXT"', "[1]"), False),
        (TWEET.replace('"TEXT"', "{}"), False),
        (TWEET.replace('"TEXT"', "true"), False),
    ],
)
def test_exactly_one_object_with_string_text(spark, line, valid):
    (row,) = ingest.line_validity_flags(lines_frame(spark, [line])).collect()
    assert (row.valid_basic, row.valid_extended) == (valid, valid)


def test_a_scalar_user_spoils_only_its_own_fields(spark):
    line = TWEET.replace('{"id":2,"name":"n","followers_count":3}', "7")
    (row,) = ingest.parse_lines(lines_frame(spark, [line])).collect()
    assert (row.is_object, row.tweet_id, row.text, row.user_id, row.language) == (True, 1, "TEXT", None, "es")


def test_impossible_times_have_no_hour(spark):
    times = [9_300_000_000_000_000, -(2**63), 2**63 - 1, 3_600_001, -1]
    rows = spark.createDataFrame([(t,) for t in times], "timestamp_ms bigint").select(hour_start().alias("h")).collect()
    assert [r.h is None for r in rows] == [True, True, True, False, False]
    lines = lines_frame(spark, [TWEET, TWEET.replace("1905357700123", "9300000000000000")])
    hours = {r.hour_start for r in quality.hourly_by_language(ingest.extended_tweets(lines)).collect()}
    assert len(hours) == 2 and None in hours and all(h is None or isinstance(h, dt.datetime) for h in hours)


def test_heavy_hitters_with_equal_counts_still_give_k(spark):
    rows = sketches.heavy_hitters(spark.range(50_000).select(F.col("id").alias("x")), ["x"], 10).collect()
    assert len(rows) == 10 and all(r.n_estimate == 1 for r in rows)
