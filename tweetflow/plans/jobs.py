"""End-to-end batch jobs: read an archive, compute, write the result to a new folder.

Each job takes DataFrames or paths and an output path; none names a fixed location.
Output folders must not exist yet; a job fails rather than overwrite a finished run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetflow.operators import bigrams as bg
from tweetflow.operators import retweets as rt
from tweetflow.operators.filters import in_language, originals
from tweetflow.operators.ingest import basic_rows, extended_rows, parse_lines, rejection_reason
from tweetflow.operators.tables import merge_into_archive
from tweetflow.schema import BASIC_EXPORT_KEYS, EXTENDED_COLUMNS
from tweetflow.session import work_dir
from tweetflow.sources import sinks
from tweetflow.sources.archive import read_text_archive


def language_filter(lines: DataFrame, lang: str) -> DataFrame:
    """Basic tweets whose language tag is exactly ``lang``, retweets included."""
    return in_language(basic_rows(parse_lines(lines, rules="basic")), lang)


def language_filter_job(lines: DataFrame, lang: str, output_path: str, single_file: bool = False) -> None:
    """Export the valid tweets of one language as JSON lines.

    Every task writes its own part file; ``single_file`` passes all rows to one task, for small exports.
    """
    sinks.write_json_lines(language_filter(lines, lang), output_path, BASIC_EXPORT_KEYS, single_file)


def language_filter_texts_job(spark: SparkSession, paths: str | list[str], lang: str, output_path: str) -> DataFrame:
    """Export the valid tweets of one language straight from raw text files, gzipped or not.

    Writes one JSON-lines file in the format of :func:`language_filter_job`, and returns the tweets with
    the file (``shard``) and ``line_no`` that each came from.  The files are parsed once.
    """
    lines = read_text_archive(spark, paths)
    tweets = in_language(basic_rows(parse_lines(lines, rules="basic"), keep=["shard", "line_no"]), lang).checkpoint()
    sinks.write_json_lines(tweets, output_path, BASIC_EXPORT_KEYS, single_file=True)
    return tweets


def export_languages_job(lines: DataFrame, lang_codes: DataFrame, output_path: str) -> None:
    """Export valid tweets of every exported language code into ``language=<code>`` folders.

    The code list is tiny and fixed in size, so it is broadcast to the scan tasks; the
    tweets are never shuffled, and every task writes its rows straight to the folders.
    """
    codes = lang_codes.where(F.col("exported")).select(F.col("code").alias("language")).distinct()
    tweets = basic_rows(parse_lines(lines, rules="basic")).join(F.broadcast(codes), "language", "left_semi")
    sinks.write_partitioned_json_lines(tweets, output_path, "language", BASIC_EXPORT_KEYS)


def top_bigrams(lines: DataFrame, lang: str, k: int = 10, mode: str = "compat") -> DataFrame:
    """(rank, w1, w2, n): the k most frequent bigrams in original tweets of ``lang``."""
    tweets = originals(extended_rows(parse_lines(lines)), lang)
    return bg.top_bigrams(tweets, k, mode)


def top_bigrams_job(lines: DataFrame, lang: str, output_path: str, k: int = 10) -> DataFrame:
    """Write the bigram report and return the ranked rows it was written from.

    The ranked rows (at most k) are checkpointed to the shared checkpoint folder, so
    the report and the returned rows come from one computation.
    """
    ranked = top_bigrams(lines, lang, k).checkpoint(eager=True)
    sinks.write_bigram_report(ranked, output_path)
    return ranked


def most_retweeted(
    lines: DataFrame, k: int | None = 10, with_tweet_json: bool = False, ids_only: bool = False
) -> DataFrame:
    """The retweet leaderboard from raw lines (see :func:`tweetflow.operators.retweets.leaderboard`).

    With a ``k``, all lines are parsed once: their ids and places are written out, the board is
    made from these, and only the lines of its tweets are read again, by a filter on shards and
    line numbers that reaches the scan.
    """
    extended = extended_rows(parse_lines(lines), keep=["shard", "line_no"])
    if ids_only or k is None:
        return rt.leaderboard(extended, k, with_tweet_json=with_tweet_json, ids_only=ids_only)
    path = work_dir(lines.sparkSession, "tweet-ids")
    ids = extended.select("shard", "line_no", "tweet_id", "is_retweet", "retweeted_user_id", "retweeted_tweet_id")
    sinks.write_table(ids, path)
    ids = lines.sparkSession.read.schema(ids.schema).parquet(path)
    board = rt.rank_authors(rt.author_board(ids), k).checkpoint()
    first = F.min(F.struct("shard", "line_no")).alias("first")
    places = ids.join(F.broadcast(board.select("tweet_id")), "tweet_id", "left_semi").groupBy("tweet_id").agg(first)
    places = places.select("first.*").collect()  # at most k
    shards, numbers = ({place[i] for place in places} - {None} for i in (0, 1))
    # Files read without line numbers are searched whole.
    chosen = F.col("shard").isin(*shards) & (F.col("line_no").isNull() | F.col("line_no").isin(*numbers))
    tweets = extended_rows(parse_lines(lines.where(chosen)), keep=["shard", "line_no"])
    return rt.described(board, tweets, with_tweet_json=with_tweet_json, first_by=["shard", "line_no"])


def most_retweeted_job(lines: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """Write the leaderboard report and return the ranked rows it was written from."""
    board = most_retweeted(lines, k, with_tweet_json=True).checkpoint(eager=True)
    sinks.write_leaderboard_report(board, output_path)
    return board


def ingest_basic_job(lines: DataFrame, output_path: str) -> None:
    """Write the typed basic tweet table, with each row's source shard and line."""
    table = basic_rows(parse_lines(lines, rules="basic"), keep=["shard", "line_no"])
    sinks.write_table(table, output_path)


def ingest_with_quarantine_job(lines: DataFrame, output_path: str) -> None:
    """Write extended tweets and rejected lines from one parse, in one pass.

    Rows land in ``outcome=valid`` (the typed extended table with shard and line_no)
    and ``outcome=rejected`` (shard, line_no, the raw value, the first rule broken and
    whether the line is still a valid basic tweet).  Together they hold every line once.
    """
    parsed = parse_lines(lines)
    ok = F.col("valid_extended")
    out = parsed.select(
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        "shard",
        "line_no",
        *[F.when(ok, F.col(c)).alias(c) for c in ["tweet_id", "text", "user_id", "user_name", "followers_count", "language"]],
        F.when(ok, F.col("has_retweet_key")).alias("is_retweet"),
        F.when(ok & F.col("has_retweet_key"), F.col("retweeted_user_id")).alias("retweeted_user_id"),
        F.when(ok & F.col("has_retweet_key"), F.col("retweeted_tweet_id")).alias("retweeted_tweet_id"),
        F.when(ok, F.col("timestamp_ms")).alias("timestamp_ms"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, rejection_reason()).alias("reason"),
        F.when(~ok, F.col("valid_basic")).alias("valid_basic"),
    )
    sinks.write_table(out, output_path, partition_by=["outcome"])


def read_ingested(spark: SparkSession, output_path: str) -> tuple[DataFrame, DataFrame]:
    """The (typed extended table, quarantine table) written by :func:`ingest_with_quarantine_job`."""
    both = spark.read.parquet(output_path)
    valid = both.where(F.col("outcome") == "valid").select("shard", "line_no", *EXTENDED_COLUMNS)
    rejected = both.where(F.col("outcome") == "rejected").select("shard", "line_no", "value", "reason", "valid_basic")
    return valid, rejected


def export_json_job(tweets: DataFrame, output_path: str, keys=BASIC_EXPORT_KEYS) -> None:
    """Write tweets as export JSON lines, in parallel part files."""
    sinks.write_json_lines(tweets, output_path, keys, single_file=False)


def merge_archive_job(archive: DataFrame, lines: DataFrame, run_time, output_path: str) -> None:
    """Write a new version of the archive with the valid tweets of ``lines`` upserted."""
    merged = merge_into_archive(archive, extended_rows(parse_lines(lines)), run_time)
    sinks.write_table(merged, output_path)


__all__ = [
    "language_filter",
    "language_filter_job",
    "language_filter_texts_job",
    "export_languages_job",
    "top_bigrams",
    "top_bigrams_job",
    "most_retweeted",
    "most_retweeted_job",
    "ingest_basic_job",
    "ingest_with_quarantine_job",
    "read_ingested",
    "export_json_job",
    "merge_archive_job",
]
