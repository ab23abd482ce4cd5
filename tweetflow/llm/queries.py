"""The corpus operators applied to the stored tables.

Each function takes the session and the folder of tables and returns one row per document
(or page) unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetflow.llm import decontaminate, lexical_search, licences, main_text, mixing, personal_data, quality, secrets, simhash, token_files, urls
from tweetflow.llm import toxicity as toxicity_model
from tweetflow.session import work_dir
from tweetflow.sources.archive import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether it is fit for training."""
    docs = read_table(spark, tables_dir, "documents")
    found = quality.judged(docs, read_table(spark, tables_dir, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"]
    return found.select("doc_id", *[f"quality.{c}" for c in columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages of the benchmark, and of how many items."""
    return decontaminate.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from every document."""
    return mixing.mixing_counts(read_table(spark, tables_dir, "documents"))


def packed_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as packed token files, reads them back and sums up each document.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path, checksums=True)


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by strict formats and by trees fitted to the corpus."""
    return personal_data.personal_data_spans(read_table(spark, tables_dir, "documents"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    return secrets.secret_spans(read_table(spark, tables_dir, "documents"))


def licences_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.licence_scan(read_table(spark, tables_dir, "documents"), licences.known_digests(spark))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url, also by its other spellings and the links its html declares."""
    pages = read_table(spark, tables_dir, "pages")
    return urls.url_verdicts(pages, urls.declared_links(pages))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity_model.toxicity_scores(docs, toxicity_model.fit_on(docs, read_table(spark, tables_dir, "labels")))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return main_text.page_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
