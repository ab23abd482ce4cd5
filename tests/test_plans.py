"""Physical plan properties: one JSON parse per scan, pushed filters, top-k without a
global sort, no Python evaluation in the core jobs."""

from __future__ import annotations

from frames import tables

from tweetflow.operators import bigrams as bg
from tweetflow.plans import jobs, queries
from tweetflow.sources.archive import read_lines


# The parse of a whole line; the typed second looks at single fields are for rare values only.
PARSE = "from_json(StructField(lines,"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_parse_per_line(spark):
    df = queries.extended_tweets(spark, tables("sf0.001"))
    assert _optimized(df).count(PARSE) == 1


def test_top_bigrams_plan(spark):
    df = jobs.top_bigrams(read_lines(spark, tables("sf0.001")), "es")
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan


def test_authors_are_chosen_on_ids_alone(spark):
    df = jobs.most_retweeted(read_lines(spark, tables("sf0.001")), ids_only=True)
    assert _optimized(df).count(PARSE) == 1
    exchanges = [line for line in _plan(df).splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("text" in line or "user_name" in line for line in exchanges)
    assert "SortMergeJoin" not in _plan(df) and "BroadcastHashJoin" not in _plan(df)


def test_leaderboard_reads_only_chosen_lines_again(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = _plan(jobs.most_retweeted(read_lines(spark, tables("sf0.001"))))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scans and all("In(shard, [" in scan and "In(line_no, [" in scan for scan in scans)


def test_shard_filter_reaches_the_scan(spark):
    lines = read_lines(spark, tables("sf0.001"), "landing/2030-05-18/18/")
    plan = _plan(lines)
    assert "PushedFilters: [IsNotNull(shard), StringStartsWith(shard,landing/2030-05-18/18/)]" in plan
    assert "ReadSchema: struct<shard:string,line_no:bigint,value:string>" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = queries.top_bigrams_per_language(spark, tables("sf0.001"))
    assert "WindowGroupLimit" in _plan(df)


def test_hour_start_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1_905_357_700_123,)], "timestamp_ms bigint").select(bg.hour_start().alias("h"))
        first = df.selectExpr("unix_timestamp(h) as s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first == 1_905_357_700_123 // 3_600_000 * 3600


# Queries that write files first run their job when called; the rest are plain plans.
WRITES_OR_TRAINS = {
    "ingest_basic_table", "ingest_extended_table", "quarantine_rejected_lines", "language_filter_export",
    "export_languages_partitioned", "export_tweets_json", "top_bigrams_report", "bigram_report_lines",
    "most_retweeted_report", "leaderboard_report_lines", "merge_into_archive", "retweet_network_components",
    "language_id_model", "incremental_bigram_counts",
}
READ_ONLY = sorted(
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(queries, name).__module__ == queries.__name__
    and name not in WRITES_OR_TRAINS
)


def test_every_read_only_query_parses_at_most_once(spark):
    for name in READ_ONLY:
        df = getattr(queries, name)(spark, tables("sf0.001"))
        assert _optimized(df).count(PARSE) <= 1, name
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan, name
