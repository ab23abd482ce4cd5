"""Every report from one stored typed table, so that the raw lines are parsed only once.

The table holds each line that is valid by the basic rules, with a flag for the extended
ones, because the language exports use the former and the rankings the latter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.functions.export import bigram_report_line, leaderboard_report_line
from tweetflow.operators import bigrams as bg
from tweetflow.operators import retweets as rt
from tweetflow.operators.filters import originals
from tweetflow.operators.ingest import parse_lines
from tweetflow.schema import BASIC_EXPORT_KEYS
from tweetflow.sources import sinks


def ingest_for_reports(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the typed table of all basic-valid lines to a new folder, and read it back."""
    link = F.col("has_retweet_key")
    table = parse_lines(lines).where("valid_basic").select(
        "shard", "line_no", "tweet_id", "text", "user_id", "user_name", "followers_count", "language", "timestamp_ms",
        link.alias("is_retweet"),
        F.when(link, F.col("retweeted_user_id")).alias("retweeted_user_id"),
        F.when(link, F.col("retweeted_tweet_id")).alias("retweeted_tweet_id"),
        "valid_extended",
    )
    sinks.write_table(table, output_path)
    return lines.sparkSession.read.schema(table.schema).parquet(output_path)


def write_reports(tweets: DataFrame, lang_codes: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """Write all reports of an ingested table below ``output_path`` and return their lines.

    ``exports`` gets the tweets of each exported language as JSON lines, ``bigrams`` each
    language's ranked pairs and ``leaderboard`` the ranked authors.  Returns ``(report,
    language, rank, line)``, where report ``tweets`` gives the number of exported tweets.
    """
    # One row per language code.
    codes = F.broadcast(lang_codes.where("exported").select(F.col("code").alias("language")).distinct())
    exported = tweets.join(codes, "language", "left_semi")
    sinks.write_partitioned_json_lines(exported, f"{output_path}/exports", "language", BASIC_EXPORT_KEYS)
    sizes = codes.join(exported.groupBy("language").count(), "language", "left")
    sizes = sizes.select("language", F.lit(1).alias("rank"), F.coalesce("count", F.lit(0)).cast("string").alias("line"))

    extended = tweets.where("valid_extended")
    texts = originals(extended).join(codes, "language", "left_semi")
    counts = bg.count_bigrams(bg.expand_bigrams(texts, keep=["language"], with_pos=False), ["language"])
    pairs = bg.rank_bigrams_per_group(counts, ["language"], k)
    pairs = pairs.select("language", "rank", bigram_report_line(F.col("w1"), F.col("w2"), F.col("n")).alias("line")).checkpoint()
    sinks.write_lines_in_order(pairs, f"{output_path}/bigrams", partition_column="language")

    board = rt.leaderboard(extended, k, with_tweet_json=True, first_by=["shard", "line_no"]).checkpoint()
    sinks.write_leaderboard_report(board, f"{output_path}/leaderboard")
    line = leaderboard_report_line(F.col("tweet_json"), F.col("tweet_retweets"), F.col("user_retweets"))
    board = board.select(F.lit("").alias("language"), "rank", line.alias("line"))

    reports = [("tweets", sizes), ("bigrams", pairs), ("leaderboard", board)]
    named = [rows.select(F.lit(name).alias("report"), "language", "rank", "line") for name, rows in reports]
    return named[0].unionByName(named[1]).unionByName(named[2])


def reports_job(lines: DataFrame, lang_codes: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """Ingest raw lines into ``<output_path>/table`` and write every report from it.

    An existing table there ends the job before anything is parsed.
    """
    return write_reports(ingest_for_reports(lines, f"{output_path}/table"), lang_codes, output_path, k)
