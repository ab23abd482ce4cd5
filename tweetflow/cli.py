"""Command-line entry point for the three archive jobs.

Run with ``spark-submit`` (or ``python -m tweetflow.cli``)::

    language-filter <lang> <output> <input>
    top-bigrams     <lang> <output> <input> [--k 10] [--mode compat|clean]
    most-retweeted  <output> <input> [--k 10]

``<input>`` is one or more raw newline-delimited files (paths, globs or folders,
comma-separated; gzip is read transparently).  With ``--table`` it is instead a folder
of stored tables holding ``tweet_lines.parquet``.  Each job writes a new folder and
fails if ``<output>`` already exists.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession

from tweetflow.plans import jobs
from tweetflow.session import build_session
from tweetflow.sources import sinks
from tweetflow.sources.archive import read_lines, read_text_archive


def _lines(spark: SparkSession, source: str, table: bool) -> DataFrame:
    # None of the three jobs needs line numbers, so raw files are read in one pass.
    return read_lines(spark, source) if table else read_text_archive(spark, source, line_numbers=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tweetflow", description="Spark jobs for tweet-stream archives.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("language-filter", help="export valid tweets of one language as JSON lines")
    p.add_argument("lang")
    p.add_argument("output")
    p.add_argument("input")
    p.add_argument("--single-file", action="store_true", help="write one file instead of one per task")

    p = sub.add_parser("top-bigrams", help="most frequent word pairs in original tweets of one language")
    p.add_argument("lang")
    p.add_argument("output")
    p.add_argument("input")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--mode", choices=["compat", "clean"], default="compat")

    p = sub.add_parser("most-retweeted", help="most retweeted authors with their best present tweet")
    p.add_argument("output")
    p.add_argument("input")
    p.add_argument("--k", type=int, default=10)

    for p in sub.choices.values():
        p.add_argument("--table", action="store_true", help="input is a folder of stored tables")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> float:
    """Run one job; returns its wall-clock seconds (also printed)."""
    args = build_parser().parse_args(argv)
    if spark is None:
        spark = build_session(app_name=f"tweetflow {args.command}")
    start = time.perf_counter()
    lines = _lines(spark, args.input, args.table)
    if args.command == "language-filter":
        jobs.language_filter_job(lines, args.lang, args.output, single_file=args.single_file)
    elif args.command == "top-bigrams":
        ranked = jobs.top_bigrams(lines, args.lang, args.k, args.mode)
        sinks.write_bigram_report(ranked, args.output)
    else:
        jobs.most_retweeted_job(lines, args.output, args.k)
    elapsed = time.perf_counter() - start
    print(f"{args.command} done in {elapsed:.3f} s")
    return elapsed


if __name__ == "__main__":
    main()
