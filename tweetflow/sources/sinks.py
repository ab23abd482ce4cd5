"""Writers for exports, reports and typed tables.

Every writer creates a new folder and fails when the folder already exists (Spark's
``errorifexists`` mode), so a finished run is never overwritten by accident.  Files are
committed by Spark's output committer: a folder with a ``_SUCCESS`` marker is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.functions.export import bigram_report_line, export_json, leaderboard_report_line
from tweetflow.schema import BASIC_EXPORT_KEYS


def write_json_lines(tweets: DataFrame, path: str, keys=BASIC_EXPORT_KEYS, single_file: bool = True) -> None:
    """Write tweets as export JSON lines.

    With ``single_file`` the parse and filter still run in parallel; only the final,
    already narrowed rows are moved to one writer task by a shuffle.  Without it every
    task writes its own part file.
    """
    lines = tweets.select(export_json(keys).alias("value"))
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").text(path)


def write_partitioned_json_lines(tweets: DataFrame, path: str, partition_column: str, keys) -> None:
    """Write export JSON lines into one sub-folder per value of ``partition_column``.

    No shuffle is involved: each scan task writes the rows it holds into one file per
    value it meets, so a language holding a third of all tweets is still written by
    every task in parallel.
    """
    lines = tweets.select(F.col(partition_column), export_json(keys).alias("value"))
    lines.write.mode("errorifexists").partitionBy(partition_column).text(path)


def write_lines_in_order(ranked: DataFrame, path: str, order_column: str = "rank", line_column: str = "line", partition_column: str | None = None) -> None:
    """Write a small ranked result as one text part file, in rank order.

    With ``partition_column`` there is one such file per value of that column.

    Only for bounded results such as top-k reports.
    """
    folders = [partition_column] if partition_column else []
    ordered = ranked.select(*folders, order_column, line_column).coalesce(1).sortWithinPartitions(*folders, order_column)
    ordered.select(*folders, line_column).write.mode("errorifexists").partitionBy(*folders).text(path)


def write_bigram_report(ranked: DataFrame, path: str) -> None:
    """Write ranked bigrams ``(rank, w1, w2, n)`` as ``((w1,w2),n)`` lines in rank order."""
    lines = ranked.select("rank", bigram_report_line(F.col("w1"), F.col("w2"), F.col("n")).alias("line"))
    write_lines_in_order(lines, path)


def write_leaderboard_report(board: DataFrame, path: str) -> None:
    """Write the leaderboard ``(rank, tweet_json, tweet_retweets, user_retweets)`` in rank order."""
    lines = board.select(
        "rank",
        leaderboard_report_line(F.col("tweet_json"), F.col("tweet_retweets"), F.col("user_retweets")).alias("line"),
    )
    write_lines_in_order(lines, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
