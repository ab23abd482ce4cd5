"""Quality rules: counts of repetition and symbols, and a language-model verdict.

The verdict compares two multinomial distributions over hashed byte trigrams: that of a
trusted set of documents and that of the whole corpus.  A document whose average log ratio
per trigram is below a fixed threshold looks like what the corpus has and the trusted set
lacks, such as rows of symbols or shouting.  Every document gets its own verdict from the
same numbers; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.words import NOT_LINE_BREAK, NOT_SPACE, byte_table, covered, mixed, repeated, slices

BUCKETS = 1 << 16
# Trigrams expected or seen less often than about this in the trusted set say little.
PRIOR = 20.0
THRESHOLD = -0.15
REPEAT_WINDOW = 5

_SYMBOLS = byte_table(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = "struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ", log_ratio: double>"


def _trigrams(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte trigram of a slice, and the flag of those that stay in one text."""
    data = texts.data.astype(np.uint32)
    n = max(0, len(data) - 2)
    code = data[:n] | data[1 : n + 1] << np.uint32(8) | data[2 : n + 2] << np.uint32(16)
    whole = np.ones(n + 2, dtype=bool)
    for back in (1, 2):
        ends = texts.offsets[1:] - back
        whole[ends[(ends >= 0) & (ends < n + 2)]] = False
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), whole[:n]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, how often each bucket occurs in all texts and in the trusted ones."""
    every, trusted = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        at, marks = 0, batch.column("trusted").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            code, whole = _trigrams(texts)
            every += np.bincount(code[whole], minlength=BUCKETS)
            of_trusted = np.repeat(marks[at : at + len(texts)].astype(bool), np.diff(texts.offsets))[: len(code)]
            trusted += np.bincount(code[whole & of_trusted], minlength=BUCKETS)
            at += len(texts)
    used = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(every[used]), pa.array(trusted[used])], ["bucket", "every", "trusted"])


def trigram_weights(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log ratio of each trigram bucket, trusted documents against all documents.

    Counts cover the whole of ``docs``; only ``BUCKETS`` sums reach the driver.
    ``trusted_ids`` has a column ``doc_id``.  Without any trusted text all weights are 0.
    """
    marks = trusted_ids.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_trusted")).distinct()
    # Labels grow with the documents, so both sides are shuffled at every size.
    marked = docs.select("doc_id", "text").join(marks.hint("merge"), F.col("doc_id") == F.col("_id"), "left")
    counts = marked.select("text", F.coalesce("_trusted", F.lit(False)).alias("trusted")).mapInArrow(
        _count_trigrams, "bucket bigint, every bigint, trusted bigint"
    )
    table = counts.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("trusted").alias("trusted")).toPandas()
    weights = np.zeros(BUCKETS)
    if table["trusted"].sum():
        expected = table["every"] * (table["trusted"].sum() / table["every"].sum())
        weights[table["bucket"]] = np.log((table["trusted"] + PRIOR) / (expected + PRIOR))
    return weights


def _measure(texts, weights: np.ndarray) -> list[np.ndarray]:
    words = texts.runs(NOT_SPACE)
    salt = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))
    characters = NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)

    lines = texts.runs(NOT_LINE_BREAK)
    seen = np.r_[0, np.cumsum(NOT_SPACE[texts.data])]
    filled = seen[lines.ends] > seen[lines.starts]
    again, _ = repeated((lines.hashes() ^ salt[lines.text_of()])[filled])
    dup_lines = np.bincount(lines.text_of()[filled][again], minlength=len(texts))

    of_word = words.text_of()
    windows, whole = words.windows(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(whole)
    _, twice = repeated((windows ^ salt[of_word[: len(windows)]])[starts])
    in_repeat = covered(starts[twice], REPEAT_WINDOW, len(of_word))
    repeat_words = np.bincount(of_word[in_repeat], minlength=len(texts))

    code, whole = _trigrams(texts)
    score = np.r_[0.0, np.cumsum(np.where(whole, weights[code], 0.0)), 0.0, 0.0]
    score[len(code) + 1 :] = score[len(code)]
    score = np.diff(score[texts.offsets]) / np.maximum(1, np.diff(texts.offsets) - 2)
    return [words.counts(), texts.count(characters), texts.count(_SYMBOLS[texts.data]), dup_lines, repeat_words, score]


def with_quality(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``quality``; all its other columns stay as they are.

    The struct holds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``log_ratio``, ``base_failed`` (under 10 words, or over a fifth of
    them in repeated five-word windows) and ``kept``.  A null or empty text has no words,
    so it fails.  Repeated rows get equal verdicts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(_RESULT)
    def measure(column: pa.Array) -> pa.Array:
        parts = [_measure(texts, shared.value) for texts in slices(column)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0)] * 6
        kinds = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*_COUNTS, "log_ratio"])

    failed = F.expr("quality.n_words < 10 OR 100 * quality.n_repeat_words > 20 * quality.n_words")
    measured = docs.withColumn("quality", measure("text")).withColumn("quality", F.col("quality").withField("base_failed", failed))
    kept = F.expr("NOT quality.base_failed") & (F.col("quality.log_ratio") >= threshold)
    return measured.withColumn("quality", F.col("quality").withField("kept", kept))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`with_quality`, trusting all documents labelled as good."""
    return with_quality(docs, trigram_weights(docs, labels.where("quality = 1")))
