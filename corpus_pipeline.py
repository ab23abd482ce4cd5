"""From raw documents to packed training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the one before
kept, and returns a DataFrame; :func:`run` writes every stage's result to the cluster's
shared folder and reads it back, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetflow.llm import decontaminate, mixing, quality, simhash, token_files
from tweetflow.llm.queries import WORD_TOKENIZER
from tweetflow.llm.storage import stored
from tweetflow.session import work_dir
from tweetflow.sources.archive import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judged(docs.select("doc_id", "text", _whole(docs)), read_table(spark, tables_dir, "labels"))
    return judged.where("quality.kept").select("document.*")


def _whole(docs: DataFrame) -> Column:
    """All columns of a row as one, ``document``, so that no name of theirs clashes with an added one."""
    return F.struct(*docs.columns).alias("document")


def _numbered(docs: DataFrame) -> DataFrame:
    """``(number, document)`` for each row; written out, so that the numbers stay."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), _whole(docs)), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest id, or without any if none has one."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "document.text"))
    ids = rows.select("number", "document.doc_id")
    groups = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number")
    first = groups.groupBy("component_id").agg(F.min(order)["number"].alias("number")).select("number")
    return rows.join(first, "number", "left_semi").select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = _numbered(docs)
    hits = decontaminate.benchmark_hits(rows.select(F.col("number").alias("doc_id"), "document.text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(hits.where("contaminated").select(F.col("doc_id").alias("number")), "number", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token files, and returns each document's place and checksum in them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return token_files.read_token_files(spark, path, checksums=True)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
