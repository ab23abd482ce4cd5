"""Reading raw newline-delimited archive files."""

from __future__ import annotations

import gzip
import os

from tweetflow.plans import jobs
from tweetflow.sources.archive import read_text_archive, split_shard_list


def _write(path, lines, compress=False):
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_text_files_keep_every_line_in_order(spark, out_dir):
    # Made-up raw lines for the test: tweets, a blank line, a cut-off line, a repeat.
    plain = [f'{{"id":{i},"text":"t {i}","user":{{"id":1,"name":"n","followers_count":2}},"lang":"es","timestamp_ms":"5"}}' for i in range(1, 200)]
    plain[10] = ""
    plain[11] = '{"id":1,"text":"ho'
    zipped = plain[:50] + plain[:3]
    _write(os.path.join(out_dir, "a.jsonl"), plain)
    _write(os.path.join(out_dir, "b.jsonl.gz"), zipped, compress=True)
    rows = read_text_archive(spark, os.path.join(out_dir, "*")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.shard), []).append((r.line_no, r.value))
    assert [v for _, v in sorted(by_file["a.jsonl"])] == plain
    assert [v for _, v in sorted(by_file["b.jsonl.gz"])] == zipped
    assert sorted(n for n, _ in by_file["a.jsonl"]) == list(range(1, len(plain) + 1))
    exported = os.path.join(out_dir, "export")
    jobs.language_filter_job(read_text_archive(spark, [os.path.join(out_dir, "a.jsonl")]), "es", exported)
    assert spark.read.text(exported).count() == len(plain) - 2


def test_shard_lists():
    assert split_shard_list("a, b,,a ,c") == ["a", "b", "c"]
    assert split_shard_list(None) == []
    assert split_shard_list(["x", "x"]) == ["x"]


def test_line_numbers_survive_split_files(spark, out_dir):
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(3000)]
    _write(os.path.join(out_dir, "big.jsonl"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_archive(spark, os.path.join(out_dir, "big.jsonl"))
        rows = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(i + 1, v) for i, v in enumerate(lines)]
