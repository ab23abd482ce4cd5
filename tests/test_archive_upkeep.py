"""Deleted tweets and archive differences, with results worked out by hand.  All rows are made up."""

from __future__ import annotations

from frames import lines_frame, tables
from pyspark.sql import functions as F

from tweetflow.operators import tables as tb
from tweetflow.plans import queries
from tweetflow.schema import EXTENDED_COLUMNS

TYPES = "tweet_id bigint, text string, user_id bigint, user_name string, followers_count bigint, language string, is_retweet boolean, retweeted_user_id bigint, retweeted_tweet_id bigint, timestamp_ms bigint"


def tweets(spark, *rows):
    """Rows of (tweet_id, text, retweeted_tweet_id)."""
    full = [(i, text, 1, "n", 2, "es", of is not None, of and 9, of, 5) for i, text, of in rows]
    return spark.createDataFrame(full, TYPES).select(*EXTENDED_COLUMNS)


def test_deleted_tweets_and_their_retweets_go(spark):
    notices = [
        '{"delete":{"status":{"id":1,"id_str":"1"}}}',
        '{"delete":{"status":{"id":"2"}}}',
        '{"delete":{"status":{"id":"2"}}}',
        '{"delete":{"status":{"id":3.5}}}',
        '{"delete":{"status":{"id":4}}} x',
        '{"delete":null}',
        '{"id":5}',
        "",
    ]
    ids = tb.deleted_tweet_ids(lines_frame(spark, notices))
    assert sorted(r.deleted_id for r in ids.collect()) == [1, 2]
    archive = tweets(spark, (1, "a", None), (4, "b", None), (4, "b", None), (6, "c", 2), (7, "d", 4))
    kept = tb.without_deleted(archive, ids)
    assert sorted(r.tweet_id for r in kept.collect()) == [4, 4, 7]
    assert tb.without_deleted(archive, ids.limit(0)).count() == 5


def test_reconciled(spark):
    lines = tweets(spark, (1, "a", None), (1, "x", None), (2, "a", None), (3, "a", 8), (3, "a", 8))
    archive = tweets(spark, (1, "x", None), (2, "b", None), (4, "a", None), (4, "a", None))
    found = {tuple(r) for r in tb.reconciled(lines, archive).collect()}
    assert found == {(1, 2, 1, "equal"), (2, 1, 1, "different"), (3, 2, 0, "not_stored"), (4, 0, 2, "only_stored")}


def test_stored_tables(spark):
    folder = tables("sf0.001")
    archive = spark.read.parquet(f"{folder}/tweet_archive.parquet")
    kept = queries.remove_deleted_tweets(spark, folder)
    assert kept.columns == archive.columns and kept.exceptAll(archive).isEmpty()
    sums = queries.reconcile_archive(spark, folder).agg(F.sum("line_rows"), F.sum("archive_rows")).first()
    assert tuple(sums) == (queries.extended_tweets(spark, folder).count(), archive.count())
