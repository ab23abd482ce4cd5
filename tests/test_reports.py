"""All reports from one ingested table, and text files streamed into the typed table."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from test_streaming import SHARDS, _all_lines, _tweet

from tweetflow.plans.reports import reports_job
from tweetflow.streaming import text_files


def test_reports_worked_out_by_hand(spark, out_dir):
    # A later delivery of a retweeted tweet, with a text that sorts before the first one's.
    again = spark.createDataFrame([("shard-9", 1, _tweet(1, "es", "aa"))], "shard string, line_no bigint, value string")
    codes = spark.createDataFrame([("es", True), ("de", True), ("en", False)], "code string, exported boolean")
    path = os.path.join(out_dir, "reports")
    rows = reports_job(_all_lines(spark).unionByName(again), codes, path).collect()
    lines = {(r.report, r.language, r.rank): r.line for r in rows}
    (board,) = [lines.pop(k) for k in list(lines) if k[0] == "leaderboard"]
    assert lines == {
        ("tweets", "es", 1): "6",
        ("tweets", "de", 1): "0",
        ("bigrams", "es", 1): "((de,la),3)",
        ("bigrams", "es", 2): "((la,casa),3)",
    }
    assert '"tweetId":1001' in board and '"text":"de la casa"' in board
    written = spark.read.text(f"{path}/bigrams/language=es").collect()
    assert [r.value for r in written] == ["((de,la),3)", "((la,casa),3)"]
    assert spark.read.text(f"{path}/exports/language=es").count() == 6
    with pytest.raises(AnalysisException):
        reports_job(_all_lines(spark), codes, path)


def test_text_files_arriving_between_runs(spark, out_dir):
    landing, output, checkpoint = (os.path.join(out_dir, d) for d in ("landing", "output", "checkpoint"))
    os.makedirs(landing)
    for i, shard in enumerate(SHARDS):
        with gzip.open(os.path.join(landing, f"shard-{i}.jsonl.gz"), "wt") as file:
            file.writelines(line + "\n" for line in shard)
        text_files.ingest_text_stream(text_files.read_text_landing(spark, landing), output, checkpoint).awaitTermination()
    text_files.ingest_text_stream(text_files.read_text_landing(spark, landing), output, checkpoint).awaitTermination()
    found = text_files.read_ingested_texts(spark, output).select("shard", "line_no", "tweet_id").collect()
    assert sorted((os.path.basename(r.shard), r.line_no, r.tweet_id) for r in found) == [
        ("shard-0.jsonl.gz", 1, 1001), ("shard-0.jsonl.gz", 2, 1002), ("shard-0.jsonl.gz", 4, 1003),
        ("shard-1.jsonl.gz", 1, 1004), ("shard-1.jsonl.gz", 3, 1005), ("shard-1.jsonl.gz", 4, 1004),
        ("shard-2.jsonl.gz", 1, 1006), ("shard-2.jsonl.gz", 2, 1007), ("shard-2.jsonl.gz", 3, 1008),
    ]
