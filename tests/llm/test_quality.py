"""Quality counts against a plain statement of the rules, and the language-model verdict."""

from __future__ import annotations

import re
from collections import Counter

from corpus_texts import tables
from pyspark.sql import functions as F

from tweetflow.llm import quality


def slow_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            hit.update(range(i, i + 5))
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(hit), failed


def labels_for(spark, docs):
    return docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))


def test_counts_match_the_rules(spark, docs, texts):
    found = quality.judged(docs, labels_for(spark, docs))
    assert found.columns == docs.columns  # "quality" takes the place of the column of that name
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = {r.doc_id: tuple(r.quality[c] for c in columns) for r in found.collect()}
    assert rows == {i: slow_counts(t) for i, t in enumerate(texts)}


def test_all_stored_texts_match_the_rules(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    found = quality.judged(docs, spark.read.parquet(f"{tables('odd')}/labels.parquet"))
    for r in found.select("text", "quality").collect():
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == slow_counts(r.text)


def test_verdict_keeps_good_documents_and_drops_junk(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    found = quality.judged(docs, labels).select("doc_id", "quality.kept", "quality.base_failed")
    judged = found.where("NOT base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.995 and share[0] < 0.1


def test_no_labels_and_no_documents(spark, docs):
    none = labels_for(spark, docs).limit(0)
    rows = quality.judged(docs, none).select("quality.*").collect()
    assert all(r.kept != r.base_failed and r.log_ratio == 0 for r in rows)
    assert quality.judged(docs.limit(0), none).count() == 0


def test_every_good_label_counts(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    weights = quality.trigram_weights(docs, labels_for(spark, docs))
    judged = quality.judged(docs, labels_for(spark, docs))
    # Where all documents are trusted, no trigram is rarer among the trusted ones.
    assert not weights.any()
    assert judged.where("quality.log_ratio != 0").count() == 0
