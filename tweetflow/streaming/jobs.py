"""Structured Streaming versions of the jobs.

The stream source is a landing folder into which collectors drop archive shards, one
Parquet file ``(shard, line_no, value)`` per shard.  Files are taken oldest first, and
``max_files_per_trigger`` shards at a time, so with one shard per trigger a micro-batch
is exactly one shard: a shard is either wholly processed or not at all.  One file is often read by
one task; a large shard can come as a folder of files instead, moved into place as a whole and read
without that limit, so that all tasks share its lines.

Every job keeps its progress in a checkpoint folder and survives restarts:

* appends (exports, typed ingest) go through Spark's file sink, which records each
  committed batch in its own log, so a replayed batch never writes twice;
* running aggregates keep their state in Spark's state store and write the rows that
  changed in a batch to ``<output>/batch_id=<n>``; a replayed batch overwrites its own
  folder, and :func:`read_latest` reads the newest value of every key;
* the archive upsert stores the tweets of each batch beside the archive and merges them when
  it is read (:mod:`tweetflow.sources.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tweetflow.functions.export import export_json
from tweetflow.operators import bigrams as bg
from tweetflow.operators import ingest
from tweetflow.operators.filters import in_language, originals
from tweetflow.operators.tables import latest_rows
from tweetflow.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, BASIC_EXPORT_KEYS, EXTENDED_COLUMNS, LINES_SCHEMA
from tweetflow.sources import runs
from tweetflow.sources.archive import read_written

# An archive row and the batch that wrote it.
_STORED = T.StructType([*ARCHIVE_SCHEMA, T.StructField("step", T.LongType())])


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of raw lines from shard files arriving in ``landing_dir``.

    With ``None`` a micro-batch takes all files that have arrived.
    """
    stream = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --------------------------------------------------------------------------- appends


def language_filter_stream(lines: DataFrame, lang: str, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the export JSON lines of valid tweets in ``lang`` to ``output_dir``."""
    tweets = in_language(ingest.basic_rows(ingest.parse_lines(lines, rules="basic")), lang)
    out = tweets.select(export_json(BASIC_EXPORT_KEYS).alias("value"))
    writer = out.writeStream.format("text").option("path", output_dir).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def ingest_stream(lines: DataFrame, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the typed extended tweets (with shard and line_no) of every arriving shard."""
    table = ingest.extended_rows(ingest.parse_lines(lines), keep=["shard", "line_no"])
    writer = table.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


# --------------------------------------------------------------------------- running aggregates


def _changelog_sink(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)

    return write


def _aggregate_stream(counts: DataFrame, output_dir: str, checkpoint: str, trigger) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_sink(output_dir))
    )
    return _start(writer, trigger)


def read_latest(spark: SparkSession, output_dir: str, keys: list[str], value_columns: list[str]) -> DataFrame:
    """The current value of every key from a changelog written by a running aggregate."""
    types = {"language": "string", "w1": "string", "w2": "string"}  # all others are whole numbers
    columns = [f"{c} {types.get(c, 'bigint')}" for c in (*keys, *value_columns, "batch_id")]
    log = read_written(spark, output_dir, ", ".join(columns))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_columns]), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in value_columns])


def language_counts_stream(lines: DataFrame, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running number of valid tweets per exact language value."""
    counts = ingest.basic_rows(ingest.parse_lines(lines, rules="basic")).groupBy("language").agg(F.count(F.lit(1)).alias("tweets"))
    return _aggregate_stream(counts, output_dir, checkpoint, trigger)


def bigram_counts_stream(lines: DataFrame, lang: str, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running bigram counts of the original tweets in ``lang``."""
    tweets = originals(ingest.extended_rows(ingest.parse_lines(lines)), lang)
    counts = bg.count_bigrams(bg.expand_bigrams(tweets, with_pos=False))
    return _aggregate_stream(counts, output_dir, checkpoint, trigger)


def retweets_per_user_stream(lines: DataFrame, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running retweets received per credited author."""
    counts = (
        ingest.extended_rows(ingest.parse_lines(lines))
        .where(F.col("is_retweet"))
        .groupBy("retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("user_retweets"))
    )
    return _aggregate_stream(counts, output_dir, checkpoint, trigger)


def top_bigrams_stream(lines: DataFrame, lang: str, output_dir: str, checkpoint: str, k: int = 10, trigger=None) -> StreamingQuery:
    """The current top-k bigrams of ``lang`` originals, written after every batch.

    The counts live in the state store; each batch ranks them (complete mode allows a
    sort and a limit after the aggregation) and writes the k rows with their rank.
    """
    tweets = originals(ingest.extended_rows(ingest.parse_lines(lines)), lang)
    counts = bg.count_bigrams(bg.expand_bigrams(tweets, with_pos=False))
    top = counts.orderBy(F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()).limit(k)

    def write(batch: DataFrame, batch_id: int) -> None:
        bg.rank_bigrams(batch, k).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = top.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def read_last_batch(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ranked bigrams written by the newest batch of :func:`top_bigrams_stream`."""
    log = read_written(spark, output_dir, "rank int, w1 string, w2 string, n bigint, batch_id bigint")
    newest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, "batch_id", "left_semi").drop("batch_id")


# --------------------------------------------------------------------------- leaderboard


def leaderboard_state_stream(lines: DataFrame, output_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running per-(tweet, author) retweet counts and the set of present tweet ids.

    Each valid line adds a presence row for its own id (author NULL) and, for a retweet,
    one count for its (target, credited author).  A target may arrive before or after its
    retweets; the state holds both kinds until the end of the stream.
    """
    extended = ingest.extended_rows(ingest.parse_lines(lines))
    presence = F.struct(
        F.col("tweet_id").alias("t"), F.lit(None).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("rt")
    )
    retweet = F.struct(
        F.col("retweeted_tweet_id").alias("t"), F.col("retweeted_user_id").alias("a"), F.lit(1).cast("bigint").alias("rt")
    )
    tagged = extended.select(
        F.inline(F.when(F.col("is_retweet"), F.array(presence, retweet)).otherwise(F.array(presence)))
    )
    counts = tagged.groupBy("t", "a").agg(F.sum("rt").alias("cnt"))
    return _aggregate_stream(counts, output_dir, checkpoint, trigger)


def leaderboard_from_state(spark: SparkSession, state_dir: str, k: int = 10) -> DataFrame:
    """The leaderboard (rank, author_id, tweet_id, tweet_retweets, user_retweets) from the
    current state written by :func:`leaderboard_state_stream`."""
    from pyspark.sql import Window

    state = read_latest(spark, state_dir, ["t", "a"], ["cnt"])
    present = F.max(F.when(F.col("a").isNull(), F.lit(True))).over(Window.partitionBy("t"))
    linked = state.select("t", "a", "cnt", present.alias("present")).where(F.col("a").isNotNull())
    per_author = linked.groupBy("a").agg(
        F.sum("cnt").alias("user_retweets"),
        F.min_by(F.struct("t", "cnt"), F.when(F.col("present"), F.struct((-F.col("cnt")).alias("neg"), "t"))).alias("best"),
    )
    board = per_author.where(F.col("best").isNotNull()).select(
        F.col("a").alias("author_id"),
        F.col("best.t").alias("tweet_id"),
        F.col("best.cnt").alias("tweet_retweets"),
        "user_retweets",
    )
    order = [F.col("user_retweets").desc(), F.col("author_id").asc()]
    top = board.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *board.columns)


# --------------------------------------------------------------------------- event time


def hourly_counts_stream(
    lines: DataFrame, output_dir: str, checkpoint: str, lateness: str = "30 minutes", trigger=None
) -> StreamingQuery:
    """Per UTC hour and language, tweet counts emitted once each, when final.

    The watermark trails the greatest event time seen by ``lateness``; an hour is
    written once the watermark passes its end, and its state is dropped then.  Rows
    arriving later than that are not counted.
    """
    valid = ingest.extended_rows(ingest.parse_lines(lines))
    # One line with an impossible time would otherwise end all hours or stop the stream.
    extended = valid.where(F.col("timestamp_ms").between(*bg.TIMESTAMP_RANGE_MS)).withColumn(
        "event_time", F.timestamp_millis(F.col("timestamp_ms"))
    )
    counts = (
        extended.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "language")
        .agg(F.count(F.lit(1)).alias("tweets"))
        .select(F.col("w.start").alias("hour_start"), "language", "tweets")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


# --------------------------------------------------------------------------- upsert


def _newest(rows: DataFrame) -> DataFrame:
    """Per tweet id, the row of the last step that wrote it."""
    payload = [c for c in ARCHIVE_COLUMNS if c != "tweet_id"]
    last = rows.groupBy("tweet_id").agg(F.max_by(F.struct(*payload, "step"), "step").alias("r"))
    return last.select("tweet_id", "r.*").select(*ARCHIVE_COLUMNS, "step")


def read_upserted(spark: SparkSession, store: str) -> DataFrame:
    """The current row of every tweet id in an archive kept by :func:`upsert_stream`."""
    return _newest(runs.read_runs(spark, store, _STORED)).drop("step")


def compact_upserted(spark: SparkSession, store: str) -> None:
    """Write the whole archive as one run, which later reads need not merge."""
    runs.merge_runs(spark, store, runs.live_runs(spark, store), _STORED, _newest)


def upsert_stream(lines: DataFrame, initial_archive: DataFrame, store: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Upsert every batch of valid tweets into the archive; a batch writes its own tweets only.

    Within a batch the last line of an id (by shard, then line) wins; the batch's rows get
    ``ingested_at`` = the time the batch is written, and replace the stored rows of their ids.
    A replayed batch replaces itself.  The archive starts as the cleaned ``initial_archive``.
    """
    if not runs.live_runs(lines.sparkSession, store):
        start = latest_rows(initial_archive).select(*ARCHIVE_COLUMNS, F.lit(runs.START).cast("bigint").alias("step"))
        runs.write_run(start, store, runs.START, _newest)
    tweets = ingest.extended_rows(ingest.parse_lines(lines), keep=["shard", "line_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in EXTENDED_COLUMNS if c != "tweet_id"]
        last = batch.groupBy("tweet_id").agg(F.max_by(F.struct(*others), F.struct("shard", "line_no")).alias("r"))
        fresh = last.select("tweet_id", "r.*").select(*EXTENDED_COLUMNS, F.current_timestamp().alias("ingested_at"), F.lit(batch_id).cast("bigint").alias("step"))
        runs.write_run(fresh, store, batch_id, _newest)

    writer = tweets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)
