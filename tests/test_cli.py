"""The command-line jobs, run in-process on the stored test tables and on raw files."""

from __future__ import annotations

import glob
import json
import os

from frames import tables

from tweetflow import cli


def _read_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_three_jobs_on_the_table(spark, out_dir):
    folder = tables("sf0.001")
    cli.main(["language-filter", "es", os.path.join(out_dir, "es"), folder, "--table"], spark)
    exported = _read_lines(os.path.join(out_dir, "es"))
    assert exported and all(json.loads(line)["language"] == "es" for line in exported)
    cli.main(["top-bigrams", "es", os.path.join(out_dir, "bigrams"), folder, "--table"], spark)
    assert len(_read_lines(os.path.join(out_dir, "bigrams"))) == 10
    cli.main(["most-retweeted", os.path.join(out_dir, "leaders"), folder, "--table", "--k", "5"], spark)
    leaders = _read_lines(os.path.join(out_dir, "leaders"))
    assert len(leaders) == 5 and all(", User retweets: " in line for line in leaders)


def test_language_filter_on_raw_files(spark, out_dir):
    raw = os.path.join(out_dir, "raw")
    os.makedirs(raw)
    values = [r.value for r in spark.read.parquet(os.path.join(tables("sf0.001"), "tweet_lines.parquet")).collect()]
    with open(os.path.join(raw, "shard.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(values) + "\n")
    cli.main(["language-filter", "es", os.path.join(out_dir, "es"), os.path.join(raw, "*.jsonl")], spark)
    from_files = sorted(_read_lines(os.path.join(out_dir, "es")))
    cli.main(["language-filter", "es", os.path.join(out_dir, "es2"), tables("sf0.001"), "--table"], spark)
    assert from_files == sorted(_read_lines(os.path.join(out_dir, "es2")))
