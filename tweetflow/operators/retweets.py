"""Retweet analytics: counts per author and per tweet, the existence join, best tweet
per author and the leaderboard.

Counting semantics: every retweet row counts, repeated deliveries and self-retweets
included; the counters embedded in the JSON are never used.  An author's total counts
retweets of tweets absent from the archive; the best tweet is chosen among the present
ones only, and authors with no present retweeted tweet drop out before ranking.

Scale notes.  About a tenth of all lines retweet one account, so every step that groups
by author or tweet aggregates partially inside each task before shuffling (``count``,
``sum`` and ``min_by`` are all combinable); no step gathers a group's rows in one task.
The leaderboard (:func:`leaderboard`) works on ids: each valid line yields a presence row
for its own id and, if it is a retweet, a retweet row for its target, and one aggregation
over both kinds feeds every later step.  Texts are read for the chosen tweets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.functions.export import export_json
from tweetflow.operators.ranking import global_rank
from tweetflow.schema import EXTENDED_COLUMNS, EXTENDED_EXPORT_KEYS

# Fields of the retweeted tweet carried through the leaderboard, in output order.
TWEET_FIELDS = ["text", "user_id", "user_name", "followers_count", "language", "timestamp_ms"]


def retweets_per_user(extended: DataFrame) -> DataFrame:
    """(retweeted_user_id, user_retweets): retweets each credited author receives."""
    return (
        extended.where(F.col("is_retweet"))
        .groupBy("retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("user_retweets"))
    )


def retweets_per_tweet(extended: DataFrame) -> DataFrame:
    """(retweeted_tweet_id, retweeted_user_id, tweet_retweets) per retweeted tweet and author."""
    return (
        extended.where(F.col("is_retweet"))
        .groupBy("retweeted_tweet_id", "retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("tweet_retweets"))
    )


def with_user_totals(per_tweet: DataFrame, per_user: DataFrame) -> DataFrame:
    """Per-tweet counts with the credited author's total attached.

    An inner equi-join on the author: both sides count the same retweets, so no row is
    lost.  Adaptive execution can split the partition of a hot author when both sides are
    checkpointed tables, and broadcasts one only when its measured size allows.
    """
    return per_tweet.join(per_user, "retweeted_user_id", "inner").select(
        "retweeted_tweet_id", "retweeted_user_id", "tweet_retweets", "user_retweets"
    )


def resolve_tweets(totals: DataFrame, tweets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Join the counted targets back to the tweets present in the archive.

    One row per (target, present row with that tweet id); absent targets vanish.
    ``author_id`` is the credited author, never compared with the row's own user_id.
    """
    keep = keep or []
    left = totals.select(
        F.col("retweeted_tweet_id").alias("tweet_id"),
        F.col("retweeted_user_id").alias("author_id"),
        "tweet_retweets",
        "user_retweets",
    )
    right = tweets.select("tweet_id", *TWEET_FIELDS, *keep)
    return left.join(right, "tweet_id", "inner").select(
        "author_id", "tweet_id", *TWEET_FIELDS, "tweet_retweets", "user_retweets", *keep
    )


def _best_order(tie_columns: list[str]) -> Column:
    # Smallest struct wins: most retweets first, then the smallest tweet id, then the
    # given tie columns (for a deterministic choice among copies of one tweet).
    return F.struct((-F.col("tweet_retweets")).alias("neg_retweets"), F.col("tweet_id"), *[F.col(c) for c in tie_columns])


def best_tweet_per_author(resolved: DataFrame, tie_columns: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Per credited author (within groups ``by``), the present tweet with most retweets.

    Ties go to the smallest tweet id.  Computed with ``min_by``, a combinable aggregate,
    so an author with very many present tweets is reduced inside each task first.
    """
    by = by or []
    tie_columns = tie_columns or []
    payload_cols = ["tweet_id", *TWEET_FIELDS, "tweet_retweets", "user_retweets"]
    best = resolved.groupBy(*by, "author_id").agg(
        F.min_by(F.struct(*payload_cols), _best_order(tie_columns)).alias("best")
    )
    return best.select(*by, "author_id", *[F.col("best")[c].alias(c) for c in payload_cols])


def rank_authors(best: DataFrame, k: int | None = 10, by: list[str] | None = None) -> DataFrame:
    """Rank authors by user_retweets descending, then author_id; keep the first k.

    Without ``by`` and with a k, this is a top-k (no global sort).  With ``by``, ranks
    restart per group and the per-group limit is applied before the shuffle.  With
    ``k=None`` every author is ranked by a distributed sort (:func:`global_rank`).
    """
    by = by or []
    order = [F.col("user_retweets").desc(), F.col("author_id").asc()]
    if not by:
        if k is None:
            return global_rank(best, order)
        top = best.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *best.columns)
    ranked = best.select(F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("rank"), *best.columns)
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def author_board(extended: DataFrame, by: str | None = None) -> DataFrame:
    """Every credited author with a present retweeted tweet, as ids and counts only:
    author_id, tweet_id (the best present tweet), tweet_retweets and user_retweets.

    Reads the id columns of ``extended`` once; see :func:`leaderboard` for the arguments.
    With ``by`` the group of each row is in ``group_value``.
    """
    group_type = extended.schema[by].dataType.simpleString() if by else "string"
    # Without ``by`` every retweet falls in one group, named by a constant.
    group_of_retweet = F.col(by) if by else F.lit("")
    presence = F.struct(
        F.col("tweet_id").alias("t"),
        F.lit(None).cast("bigint").alias("a"),
        F.lit(None).cast(group_type).alias("g"),
        F.lit(0).cast("bigint").alias("rt"),
        F.lit(True).alias("here"),
    )
    retweet = F.struct(
        F.col("retweeted_tweet_id").alias("t"),
        F.col("retweeted_user_id").alias("a"),
        group_of_retweet.cast(group_type).alias("g"),
        F.lit(1).cast("bigint").alias("rt"),
        F.lit(False).alias("here"),
    )
    tagged = extended.select(
        F.inline(F.when(F.col("is_retweet"), F.array(presence, retweet)).otherwise(F.array(presence)))
    )
    # One aggregation for both kinds: retweets and repeated deliveries combine in each task.
    agg = tagged.groupBy("t", "a", "g").agg(F.sum("rt").alias("cnt"), F.max("here").alias("here"))
    # A window group is one tweet id: a presence row plus one row per crediting author and
    # group, so even the most retweeted tweet makes a tiny group.
    present = F.max("here").over(Window.partitionBy("t"))
    linked = agg.select("a", "g", "t", "cnt", present.alias("present")).where(F.col("a").isNotNull())
    # Per author: the total over all targets, and the best target among present ones
    # (min_by skips rows whose ordering is NULL, that is absent targets).
    best = linked.groupBy("g", "a").agg(
        F.sum("cnt").alias("user_retweets"),
        F.min_by(F.struct("t", "cnt"), F.when(F.col("present"), F.struct((-F.col("cnt")).alias("neg"), F.col("t")))).alias("best"),
    )
    board = best.where(F.col("best").isNotNull()).select(
        F.col("g").alias("group_value"),
        F.col("a").alias("author_id"),
        F.col("best.t").alias("tweet_id"),
        F.col("best.cnt").alias("tweet_retweets"),
        F.col("user_retweets"),
    )
    return board if by else board.drop("group_value")


def with_tweet_fields(board: DataFrame, extended: DataFrame, first_by: list[str] | None = None) -> DataFrame:
    """Adds the extended columns of each board row's tweet, read in a second scan.

    The board holds chosen tweets only and is checkpointed, so neither side of the join is
    computed twice.  Of copies that differ, the one with the smallest values is taken,
    or with ``first_by`` the one that is smallest in those columns of ``extended`` first.
    """
    board = board.checkpoint()
    others = [c for c in EXTENDED_COLUMNS if c != "tweet_id"]
    chosen = extended.join(board.select("tweet_id").distinct(), "tweet_id", "left_semi")
    tweets = chosen.groupBy("tweet_id").agg(F.min_by(F.struct(*others), F.struct(*(first_by or []), *others)).alias("_tweet"))
    return board.join(tweets, "tweet_id").select(*board.columns, *[F.col("_tweet")[c].alias(c) for c in others])


def leaderboard(
    extended: DataFrame,
    k: int | None = 10,
    by: str | None = None,
    with_tweet_json: bool = False,
    ids_only: bool = False,
    first_by: list[str] | None = None,
) -> DataFrame:
    """The retweet leaderboard from the extended tweet table.

    Authors are chosen and ranked on ids alone; only then are the fields of their best
    tweets read.  ``ids_only`` leaves those out and reads ``extended`` once.  When a tweet
    id was delivered with different values, the copy with the smallest values is reported,
    or the first by the columns ``first_by``.
    With ``by`` (say "language") the leaderboard is computed separately per value of that
    column of the retweets, while presence is still checked against every tweet.

    Result: [by], rank, author_id, tweet_id, tweet fields, tweet_retweets,
    user_retweets, and with ``with_tweet_json`` the export JSON of the chosen tweet row.
    """
    ranked = rank_authors(author_board(extended, by), k, by=["group_value"] if by else None)
    lead = [F.col("group_value").alias(by)] if by else []
    if ids_only:
        return ranked.select(*lead, "rank", "author_id", "tweet_id", "tweet_retweets", "user_retweets")
    return described(ranked, extended, by, with_tweet_json, first_by)


def described(
    ranked: DataFrame, extended: DataFrame, by: str | None = None, with_tweet_json: bool = False, first_by: list[str] | None = None
) -> DataFrame:
    """A leaderboard of ids with the fields of its tweets, which ``extended`` holds."""
    lead = [F.col("group_value").alias(by)] if by else []
    ranked = with_tweet_fields(ranked, extended, first_by)
    extra = [export_json(EXTENDED_EXPORT_KEYS).alias("tweet_json")] if with_tweet_json else []
    # With a group, a tweet field of the same name (say the tweet's own language) is
    # renamed tweet_<name> so the group keeps the plain name.
    fields = [F.col(c).alias(f"tweet_{c}" if c == by else c) for c in TWEET_FIELDS]
    board = ranked.select(*lead, "rank", "author_id", "tweet_id", *fields, "tweet_retweets", "user_retweets", *extra)
    return board.orderBy(*([by] if by else []), "rank")


def top_authors_by_total(per_user: DataFrame, k: int = 10) -> DataFrame:
    """Top-k credited authors by all retweets received, present tweets or not."""
    order = [F.col("user_retweets").desc(), F.col("retweeted_user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "retweeted_user_id", "user_retweets")


def absent_retweeted_tweets(extended: DataFrame) -> DataFrame:
    """Counted (tweet, author) targets whose tweet id matches no tweet of the archive.

    Read once: each line yields a presence row for its own id and, for a retweet, a row
    for its target; after one aggregation a window over each tweet id (one presence row
    plus one row per crediting author) tells whether the target is present.
    """
    presence = F.struct(F.col("tweet_id").alias("t"), F.lit(None).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("rt"))
    retweet = F.struct(
        F.col("retweeted_tweet_id").alias("t"), F.col("retweeted_user_id").alias("a"), F.lit(1).cast("bigint").alias("rt")
    )
    tagged = extended.select(
        F.inline(F.when(F.col("is_retweet"), F.array(presence, retweet)).otherwise(F.array(presence)))
    )
    counts = tagged.groupBy("t", "a").agg(F.sum("rt").alias("tweet_retweets"))
    present = F.max(F.col("a").isNull()).over(Window.partitionBy("t"))
    linked = counts.select("t", "a", "tweet_retweets", present.alias("present"))
    return linked.where(F.col("a").isNotNull() & ~F.col("present")).select(
        F.col("t").alias("retweeted_tweet_id"), F.col("a").alias("retweeted_user_id"), "tweet_retweets"
    )
