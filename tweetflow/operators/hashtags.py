"""Hashtag counts: which tags each language's original tweets use most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A hashtag is '#' followed by letters, digits or underscores (any script).
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def hashtags(text_column: str = "text"):
    """The lower-cased hashtags of a text, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(F.col(text_column), F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t))


def top_hashtags(tweets: DataFrame, group: str | list[str] = "language", k: int = 10) -> DataFrame:
    """Per group, the k most used hashtags: (group..., rank, hashtag, n).

    Counting combines inside each task before the shuffle; the per-group limit runs
    before the final shuffle as well.
    """
    groups = [group] if isinstance(group, str) else list(group)
    tags = tweets.select(*groups, F.explode(hashtags()).alias("hashtag"))
    counts = tags.groupBy(*groups, "hashtag").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*groups).orderBy(F.col("n").desc(), F.col("hashtag").asc())
    ranked = counts.select("*", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(*groups, "rank", "hashtag", "n")
