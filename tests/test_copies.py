"""Whole texts and recovered tweets, on lines made up for the test."""

from __future__ import annotations

import json

import pytest
from frames import lines_frame

from tweetflow.operators.copies import full_texts, recovered_tweets


def tweet(tweet_id, at=1000, **more):
    user = {"id": 7, "name": "n", "followers_count": 1}
    return {"id": tweet_id, "text": "cut", "user": user, "lang": "es", "timestamp_ms": str(at), **more}


def copy(tweet_id, text="copy", **more):
    user = {"id": 8, "name": "m", "followers_count": "5"}
    return {"id": tweet_id, "text": text, "user": user, "lang": "en", "created_at": "Sat May 18 19:04:05 +0000 2030", **more}


@pytest.mark.parametrize(
    "more,expected",
    [
        ({}, ("cut", False)),
        ({"extended_tweet": {"full_text": "all of it \né " * 99}}, ("all of it \né " * 99, True)),
        ({"extended_tweet": {"full_text": ""}}, ("", True)),
        ({"extended_tweet": {"full_text": "12"}}, ("12", True)),
        ({"extended_tweet": {"full_text": 12}}, ("cut", False)),
        ({"extended_tweet": {"full_text": {"a": 1}}}, ("cut", False)),
        ({"extended_tweet": "text"}, ("cut", False)),
        ({"extended_tweet": [1]}, ("cut", False)),
        ({"extended_tweet": None}, ("cut", False)),
        ({"retweeted_status": copy(2)}, ("copy", False)),
        ({"retweeted_status": copy(2, text=5), "extended_tweet": {"full_text": "own"}}, ("cut", False)),
        ({"retweeted_status": copy(2, text="")}, ("", False)),
        ({"retweeted_status": copy(2, extended_tweet={"full_text": "whole"})}, ("whole", True)),
        ({"retweeted_status": copy(2, extended_tweet=3)}, ("copy", False)),
    ],
)
def test_full_texts(spark, more, expected):
    [row] = full_texts(lines_frame(spark, [json.dumps(tweet(1, **more))])).collect()
    assert (row.tweet_id, row.full_text, row.restored) == (1, *expected)


def test_recovered_tweets(spark):
    unusable = [{"lang": None}, {"text": 3}, {"created_at": "Sat Feb 30 19:04:05 +0000 2030"}, {"created_at": "2030-05-18"}, {"user": {"id": 8, "name": "m"}}]
    lines = [
        tweet(1),
        tweet(2, retweeted_status=copy(1)),  # collected itself
        tweet(3, at=5000, retweeted_status=copy(50, text="late")),
        tweet(4, at=4000, retweeted_status=copy(50, text="early")),
        tweet(5, at=9000, retweeted_status=copy(50, lang=None)),
        tweet(6, retweeted_status=copy(51, text="first")),
        tweet(7, retweeted_status=copy(51, text="second", created_at="Xyz May 18 19:04:05 +0200 2030")),
        *[tweet(10 + i, retweeted_status=copy(60 + i, **more)) for i, more in enumerate(unusable)],
    ]
    values = [json.dumps(line) for line in lines]
    found = sorted(tuple(r) for r in recovered_tweets(lines_frame(spark, values + values)).collect())
    at = 1905361445000
    assert found == [(50, "late", 8, "m", 5, "en", at), (51, "second", 8, "m", 5, "en", at - 7200000)]
    assert recovered_tweets(lines_frame(spark, values[:2])).count() == 0
