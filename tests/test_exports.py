"""Export JSON lines and report files, each written and read back."""

from __future__ import annotations

import glob
import json
import os

import pytest
from frames import lines_frame, tables
from pyspark.sql import functions as F

from tweetflow.functions.export import export_json
from tweetflow.operators import ingest
from tweetflow.plans import jobs
from tweetflow.schema import BASIC_EXPORT_KEYS, EXTENDED_EXPORT_KEYS
from tweetflow.sources.archive import read_lines

# A made-up tweet whose text needs every kind of escape.
TRICKY_TEXT = "it's <b> & a=b \u2028 \u2029 \"q\" \\u001F \\ \x01\x0b\x1f\t\n\r\b\f é😀"


def _tweet_line(text, lang="es", tweet_id=1, user="n"):
    return json.dumps(
        {
            "id": tweet_id,
            "text": text,
            "user": {"id": 2, "name": user, "followers_count": 3},
            "lang": lang,
            "timestamp_ms": "4",
        }
    )


def test_export_line_format(spark):
    df = ingest.basic_tweets(lines_frame(spark, [_tweet_line("it's")]))
    line = df.select(export_json(BASIC_EXPORT_KEYS).alias("l")).first().l
    assert line == '{"tweetId":1,"text":"it\\u0027s","userId":2,"userName":"n","language":"es","timestampMs":4}'


def test_escapes_round_trip(spark):
    df = ingest.basic_tweets(lines_frame(spark, [_tweet_line(TRICKY_TEXT)]))
    line = df.select(export_json(BASIC_EXPORT_KEYS).alias("l")).first().l
    assert json.loads(line)["text"] == TRICKY_TEXT
    for raw in ["'", "<", ">", "&", "=", "\u2028", "\u2029", "\x01", "\x1f"]:
        assert raw not in line
    assert "\\u0001\\u000b\\u001f" in line
    assert "\\\\u001F" in line  # the literal backslash-u text stays as written
    assert "\\t" in line and "\\n" in line and "é😀" in line


def test_extended_line_omits_null_links(spark):
    df = ingest.extended_tweets(lines_frame(spark, [_tweet_line("x")]))
    line = df.select(export_json(EXTENDED_EXPORT_KEYS).alias("l")).first().l
    assert line == (
        '{"tweetId":1,"text":"x","userId":2,"userName":"n","followersCount":3,'
        '"language":"es","isRetweeted":false,"timestampMs":4}'
    )


def test_every_export_line_parses_back_to_its_row(spark):
    tweets = ingest.basic_tweets(read_lines(spark, tables("odd")))
    rows = tweets.select("*", export_json(BASIC_EXPORT_KEYS).alias("line")).collect()
    for row in rows:
        parsed = json.loads(row.line)
        assert list(parsed) == [key for key, _ in BASIC_EXPORT_KEYS]
        assert [parsed[key] for key, _ in BASIC_EXPORT_KEYS] == [row[src] for _, src in BASIC_EXPORT_KEYS]


def test_language_export_writes_one_file_and_refuses_existing_folder(spark, out_dir):
    lines = lines_frame(spark, [_tweet_line("a", "es"), _tweet_line("b", "ES"), _tweet_line("c", "es", 2)])
    path = os.path.join(out_dir, "es")
    jobs.language_filter_job(lines, "es", path, single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        texts = sorted(json.loads(line)["text"] for line in f)
    assert texts == ["a", "c"]
    with pytest.raises(Exception):
        jobs.language_filter_job(lines, "es", path, single_file=True)


def test_reports_keep_rank_order(spark, out_dir):
    lines = read_lines(spark, tables("sf0.001"))
    path = os.path.join(out_dir, "bigrams")
    ranked = jobs.top_bigrams_job(lines, "es", path).collect()
    with open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8") as f:
        written = f.read().split("\n")[:-1]
    assert written == [f"(({r.w1},{r.w2}),{r.n})" for r in sorted(ranked, key=lambda r: r.rank)]
    path = os.path.join(out_dir, "leaders")
    board = jobs.most_retweeted_job(lines, path).collect()
    with open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8") as f:
        written = f.read().split("\n")[:-1]
    assert len(written) == len(board)
    for row, line in zip(sorted(board, key=lambda r: r.rank), written):
        assert line.endswith(f", Tweet retweets: {row.tweet_retweets}, User retweets: {row.user_retweets})")
        assert json.loads(line[1 : line.index(", Tweet retweets: ")])["tweetId"] == row.tweet_id


def test_partitioned_export_has_one_folder_per_exported_language(spark, out_dir):
    lines = read_lines(spark, tables("sf0.001"))
    codes = spark.read.parquet(os.path.join(tables("sf0.001"), "lang_codes.parquet"))
    path = os.path.join(out_dir, "by-language")
    jobs.export_languages_job(lines, codes, path)
    exported = sorted(r.code for r in codes.where("exported").collect())
    folders = sorted(os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(path, "language=*")))
    assert set(folders) <= set(exported)
    back = spark.read.json(path)
    assert back.where(F.col("language").isin(exported)).count() == back.count()
