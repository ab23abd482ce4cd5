"""Stream jobs on a landing folder of small shard files, stopped and restarted."""

from __future__ import annotations

import json
import os

from tweetflow.operators import ingest
from tweetflow.operators import bigrams as bg
from tweetflow.streaming import event_time
from tweetflow.streaming import jobs as sj


def _tweet(i, lang, text, retweet_of=None):
    # Made-up tweets for the test.
    obj = {
        "id": 1000 + i,
        "text": text,
        "user": {"id": i % 5, "name": f"u{i % 5}", "followers_count": i},
        "lang": lang,
        "timestamp_ms": str(1_905_357_600_000 + i * 60_000),
    }
    if retweet_of:
        obj["retweeted_status"] = {"id": retweet_of[0], "user": {"id": retweet_of[1]}}
    return json.dumps(obj)


SHARDS = [
    [_tweet(1, "es", "de la casa"), _tweet(2, "en", "the song"), "", _tweet(3, "es", "la casa de", (1001, 1))],
    [_tweet(4, "es", "de la casa"), '{"id":5,"text":"cut', _tweet(5, "fr", "la france"), _tweet(4, "es", "de la casa")],
    [_tweet(6, "ES", "de la"), _tweet(7, "es", "casa de la", (1001, 1)), _tweet(8, "en", "the song", (999, 3))],
]


def _stage(spark, landing, index):
    rows = [(f"shard-{index}", n + 1, v) for n, v in enumerate(SHARDS[index])]
    tmp = os.path.join(landing + "-tmp", str(index))
    spark.createDataFrame(rows, "shard string, line_no bigint, value string").coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, f"shard-{index}.parquet")
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def _all_lines(spark):
    rows = [(f"shard-{i}", n + 1, v) for i, shard in enumerate(SHARDS) for n, v in enumerate(shard)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, value string")


def _run_in_two_rounds(spark, out_dir, start):
    landing = os.path.join(out_dir, "landing")
    checkpoint = os.path.join(out_dir, "checkpoint")
    output = os.path.join(out_dir, "output")
    _stage(spark, landing, 0)
    start(sj.read_landing(spark, landing), output, checkpoint).awaitTermination()
    _stage(spark, landing, 1)
    _stage(spark, landing, 2)
    start(sj.read_landing(spark, landing), output, checkpoint).awaitTermination()
    start(sj.read_landing(spark, landing), output, checkpoint).awaitTermination()
    return output


def test_running_counts_equal_batch_counts(spark, out_dir):
    output = _run_in_two_rounds(spark, out_dir, sj.language_counts_stream)
    got = {r.language: r.tweets for r in sj.read_latest(spark, output, ["language"], ["tweets"]).collect()}
    batch = ingest.basic_tweets(_all_lines(spark)).groupBy("language").count().collect()
    assert got == {r.language: r["count"] for r in batch} == {"es": 5, "en": 2, "fr": 1, "ES": 1}


def test_ingest_stream_writes_each_line_once(spark, out_dir):
    output = _run_in_two_rounds(spark, out_dir, sj.ingest_stream)
    got = sorted((r.shard, r.line_no) for r in spark.read.parquet(output).collect())
    batch = ingest.extended_tweets(_all_lines(spark), keep=["shard", "line_no"])
    assert got == sorted((r.shard, r.line_no) for r in batch.collect())


def test_top_bigrams_stream_matches_batch(spark, out_dir):
    output = _run_in_two_rounds(
        spark, out_dir, lambda lines, out, cp: sj.top_bigrams_stream(lines, "es", out, cp, k=3)
    )
    got = [tuple(r) for r in sj.read_last_batch(spark, output).orderBy("rank").collect()]
    originals = ingest.extended_tweets(_all_lines(spark)).where("not is_retweet and language = 'es'")
    expected = [tuple(r) for r in bg.top_bigrams(originals, 3).orderBy("rank").collect()]
    assert got == expected


def test_stream_leaderboard_counts_targets_arriving_later(spark, out_dir):
    output = _run_in_two_rounds(spark, out_dir, sj.leaderboard_state_stream)
    board = sj.leaderboard_from_state(spark, output).collect()
    # Tweet 1001 (author 1) arrives in the first shard, its retweets in the first and
    # third; the retweet of 999 (author 3) points at a tweet that never arrives.
    assert [(r.author_id, r.tweet_id, r.tweet_retweets, r.user_retweets) for r in board] == [(1, 1001, 2, 2)]


def test_language_filter_stream_appends_json_lines(spark, out_dir):
    output = _run_in_two_rounds(spark, out_dir, lambda lines, out, cp: sj.language_filter_stream(lines, "es", out, cp))
    texts = sorted(json.loads(r.value)["text"] for r in spark.read.text(output).collect())
    assert texts == sorted(["de la casa", "la casa de", "de la casa", "de la casa", "casa de la"])


def test_a_shard_of_several_files_is_one_batch(spark, out_dir):
    for index in range(3):
        _stage(spark, f"{out_dir}/landing", index)
    lines = sj.read_landing(spark, f"{out_dir}/landing", max_files_per_trigger=None)
    sj.language_counts_stream(lines, f"{out_dir}/output", f"{out_dir}/checkpoint").awaitTermination()
    assert [name for name in os.listdir(f"{out_dir}/output") if name.startswith("batch_id=")] == ["batch_id=0"]


def test_retweet_delays_parse_lines_once(spark, out_dir, capsys):
    _stage(spark, f"{out_dir}/landing", 0)
    lines = sj.read_landing(spark, f"{out_dir}/landing")
    query = event_time.retweet_delay_stream(lines, f"{out_dir}/output", f"{out_dir}/checkpoint")
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("ReusedExchange") == 1  # the ids and times of both sides
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/output").collect()] == [(1003, 1001, 1_905_357_780_000, 120_000)]
