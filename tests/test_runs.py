"""Tables stored as runs: the cost of a step, repeated steps, and stops at any moment."""

from __future__ import annotations

import os

import pytest
from frames import tables
from pyspark.sql import functions as F

from tweetflow.plans import incremental
from tweetflow.sources import runs
from tweetflow.sources.archive import read_lines
from tweetflow.streaming import jobs as sj

SCHEMA = "k long, n long"


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def step(spark, store, at, first=0):
    runs.write_run(spark.createDataFrame([(k, at + 1) for k in range(first, at + 1)], SCHEMA), store, at, summed)


def totals(spark, store):
    return {r.k: r.n for r in summed(runs.read_runs(spark, store, SCHEMA)).collect()}


def test_few_runs_are_left_and_nothing_is_lost(spark, out_dir, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 3)
    runs.write_run(spark.createDataFrame([(0, 100)], SCHEMA), out_dir, runs.START, summed)
    for at in range(10):
        step(spark, out_dir, at)
    assert runs.live_runs(spark, out_dir) == [(-1, -1), (0, 8), (9, 9)] and runs.next_step(spark, out_dir) == 10
    expected = {k: sum(range(k + 1, 11)) + (100 if k == 0 else 0) for k in range(10)}
    assert totals(spark, out_dir) == expected
    step(spark, out_dir, 9)  # repeated, alone and inside a merged run
    step(spark, out_dir, 4)
    assert totals(spark, out_dir) == expected
    runs.merge_runs(spark, out_dir, runs.live_runs(spark, out_dir), SCHEMA, summed)
    assert runs.live_runs(spark, out_dir) == [(-1, 9)] and totals(spark, out_dir) == expected


def test_a_merge_that_was_stopped_does_not_count(spark, out_dir, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    step(spark, out_dir, 0)
    step(spark, out_dir, 1)
    assert runs.live_runs(spark, out_dir) == [(0, 1)]
    os.remove(os.path.join(out_dir, "run=0-1", "_SUCCESS"))
    assert runs.live_runs(spark, out_dir) == [(0, 0), (1, 1)] and totals(spark, out_dir) == {0: 3, 1: 2}


def test_a_merge_of_bigram_counts_writes_what_is_new(spark, out_dir):
    lines = read_lines(spark, tables("sf0.001"))
    shards = sorted(r.shard for r in lines.select("shard").distinct().collect())
    assert incremental.merge_new_shards(spark, lines.where(F.col("shard") != shards[0]), "es", out_dir) == len(shards) - 1
    assert incremental.merge_new_shards(spark, lines, "es", out_dir) == 1
    assert incremental.merge_new_shards(spark, lines, "es", out_dir) == 0
    sizes = [spark.read.parquet(f"{out_dir}/run={at}-{at}").count() for at in (0, 1)]
    assert sizes[1] < sizes[0] / 2


@pytest.mark.parametrize("compact", [False, True])
def test_upserts_keep_the_last_row_of_each_id(spark, out_dir, compact):
    def row(tweet_id, text, at):
        return (tweet_id, text, 1, "n", 1, "es", False, None, None, 0, None, at)

    def add(at, *texts):
        runs.write_run(spark.createDataFrame([row(*t, at) for t in texts], sj._STORED), out_dir, at, sj._newest)

    add(runs.START, (1, "old"), (2, "old"))
    add(0, (2, "new"), (3, "new"))
    add(1, (3, "newer"))
    if compact:
        sj.compact_upserted(spark, out_dir)
        assert len(runs.live_runs(spark, out_dir)) == 1
    add(2, (4, "newest"))
    found = {r.tweet_id: r.text for r in sj.read_upserted(spark, out_dir).collect()}
    assert found == {1: "old", 2: "new", 3: "newer", 4: "newest"}
