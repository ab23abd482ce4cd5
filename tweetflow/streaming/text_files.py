"""Collectors' text files, gzipped or not, streamed into the typed table.

A file is read whole in one micro-batch, so every line can be numbered by its position in
the file.  Each batch writes its own folder ``<output>/batch_id=<n>``; a batch replayed after
a stop writes the same folder again, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetflow.operators.ingest import extended_rows, parse_lines
from tweetflow.schema import INGESTED_SCHEMA
from tweetflow.sources.archive import number_lines, read_written


def read_text_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of raw lines from text files arriving in ``landing_dir`` or below it."""
    stream = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true")
    return stream.text(landing_dir).select(
        F.col("_metadata.file_path").alias("shard"), F.col("_metadata.file_block_start").alias("block_start"), "value"
    )


def ingest_text_stream(lines: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the valid tweets of every arriving file to the typed table in ``output_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table = extended_rows(parse_lines(number_lines(batch)), keep=["shard", "line_no"])
        table.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested_texts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed table that :func:`ingest_text_stream` has written so far."""
    return read_written(spark, output_dir, INGESTED_SCHEMA)
