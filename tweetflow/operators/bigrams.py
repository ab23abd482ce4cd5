"""Bigram operators: tokens, normalisation, adjacent pairs, counts and rankings.

Pairs are produced per tweet with array functions and exploded into rows; counting is a
``groupBy`` whose partial aggregation runs before the shuffle, so a hot pair such as
("de", "la") is combined inside each task.  Rankings use ``orderBy(...).limit(k)``,
which Spark plans as a per-partition top-k (``TakeOrderedAndProject``) instead of a
global sort, and ``row_number`` windows with a filter, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.functions.text import bigram_pairs, normalize_tokens, tokenize
from tweetflow.session import checkpoint_dir


def with_tokens(tweets: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``tokens``: the text split at U+0020 spaces, empty pieces removed."""
    return tweets.withColumn("tokens", tokenize(F.col(text_column)))


def with_normalized_tokens(tweets: DataFrame, mode: str = "compat") -> DataFrame:
    """Replaces ``tokens`` element-wise by the ``compat`` or ``clean`` token rule."""
    return tweets.withColumn("tokens", normalize_tokens(F.col("tokens"), mode))


def normalized_tokens(tweets: DataFrame, mode: str = "compat", text_column: str = "text"):
    """The normalised token array of each tweet's text, as a column expression."""
    return normalize_tokens(tokenize(F.col(text_column)), mode)


def expand_bigrams(tweets: DataFrame, mode: str = "compat", keep: list[str] | None = None, with_pos: bool = True) -> DataFrame:
    """One row per adjacent pair of normalised tokens: (keep..., pos, w1, w2).

    A tweet of m tokens gives max(m - 1, 0) rows; pairs never span tweets; empty words
    are kept; repeated tweet rows repeat their pairs.
    """
    keep = keep or []
    pairs = tweets.select(*keep, F.inline(bigram_pairs(normalized_tokens(tweets, mode))))
    cols = [*keep, "pos", "w1", "w2"] if with_pos else [*keep, "w1", "w2"]
    return pairs.select(*cols)


def count_bigrams(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of every ordered pair (w1, w2), optionally within groups ``by``."""
    by = by or []
    return pairs.groupBy(*by, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def rank_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent pairs with rank 1..k: n descending, then w1, w2 ascending.

    Strings compare by UTF-8 bytes, which is code-point order.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc())
    # The window runs on at most k rows already gathered by the limit.
    return top.select(F.row_number().over(order).alias("rank"), "w1", "w2", "n")


def rank_bigrams_per_group(counts: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """Top-k pairs within each group, with rank 1..k per group."""
    order = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc())
    ranked = counts.select("*", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", "w1", "w2", "n")


def top_bigrams(originals: DataFrame, k: int = 10, mode: str = "compat") -> DataFrame:
    """The k most frequent bigrams over original tweets: (rank, w1, w2, n)."""
    pairs = expand_bigrams(originals, mode, with_pos=False)
    return rank_bigrams(count_bigrams(pairs), k)


def bigram_totals(originals: DataFrame, group: str = "language") -> DataFrame:
    """Per group: originals, pair occurrences and distinct pairs.

    Groups whose originals have no pair still appear, with zeros.  Each tweet yields one
    marker row (w1 NULL) carrying its pair count, plus one row per pair; one aggregation
    by (group, w1, w2) and one by group then give all three numbers from a single read.
    """
    pairs = bigram_pairs(normalized_tokens(originals))
    marker = F.struct(F.lit(None).cast("string").alias("w1"), F.lit(None).cast("string").alias("w2"), F.size(pairs).cast("bigint").alias("k"))
    as_rows = F.transform(pairs, lambda p: F.struct(p["w1"].alias("w1"), p["w2"].alias("w2"), F.lit(1).cast("bigint").alias("k")))
    tagged = originals.select(group, F.inline(F.concat(F.array(marker), as_rows)))
    per_pair = tagged.groupBy(group, "w1", "w2").agg(F.count(F.lit(1)).alias("rows"), F.sum("k").alias("k"))
    is_marker = F.col("w1").isNull()
    return per_pair.groupBy(group).agg(
        F.sum(F.when(is_marker, F.col("rows")).otherwise(0)).cast("bigint").alias("originals"),
        F.sum(F.when(is_marker, F.col("k")).otherwise(0)).cast("bigint").alias("occurrences"),
        F.count(F.when(~is_marker, F.lit(1))).cast("bigint").alias("distinct_bigrams"),
    )


# Epoch milliseconds of the first and last moment that a TIMESTAMP can show.
TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def hour_start(timestamp_ms_column: str = "timestamp_ms"):
    """The UTC hour containing an epoch-milliseconds timestamp, as a TIMESTAMP.

    Floors on the epoch number itself, so the session time zone plays no part.  Times
    outside the years 1 to 9999 give NULL.
    """
    ms = F.col(timestamp_ms_column)
    return F.when(ms.between(*TIMESTAMP_RANGE_MS), F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000))))


def collocations(counts: DataFrame) -> DataFrame:
    """Every pair of ``counts`` (w1, w2, n) with how far it exceeds what chance would give.

    ``first_n`` and ``second_n`` count the pairs that begin with w1 and end with w2.  ``score`` is the
    log-likelihood ratio of the pair against independent words, negative for pairs that are
    rarer than by chance.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    roles = [F.struct(F.col(w).alias("word"), F.when(F.lit(w == "w1"), F.col("n")).alias("first_n"), F.when(F.lit(w == "w2"), F.col("n")).alias("second_n")) for w in ("w1", "w2")]
    # One row per word, stored: joined with it, the pairs of a very frequent word can be split over tasks.
    words = counts.select(F.inline(F.array(*roles))).groupBy("word").agg(F.sum("first_n").alias("first_n"), F.sum("second_n").alias("second_n")).checkpoint()
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    scored = counts.join(words.select(F.col("word").alias("w1"), "first_n"), "w1").join(words.select(F.col("word").alias("w2"), "second_n"), "w2")
    n, first, second = (F.col(c).cast("double") for c in ("n", "first_n", "second_n"))
    # All four cells differ from their expected values by the same amount.
    excess = n - first * second / total
    cells = [
        (n, first * second, excess),
        (first - n, first * (total - second), -excess),
        (second - n, (total - first) * second, -excess),
        (total - first - second + n, (total - first) * (total - second), excess),
    ]
    terms = [F.when(seen > 0, seen * F.log1p(more * total / expected)).otherwise(0.0) for seen, expected, more in cells]
    ratio = 2 * (terms[0] + terms[1] + terms[2] + terms[3])
    return scored.select("w1", "w2", "n", "first_n", "second_n", F.when(excess < 0, -ratio).otherwise(ratio).alias("score"))
