"""Authors who are retweeted by the same users, with an exact top-k for each.

Counting shared retweeters pair by pair would cost the square of what the busiest user retweets.
So users are told apart by how many authors they retweet:

* For ordinary users, all pairs of their authors are counted.
* For busy ones, authors are grouped into classes: the same number of retweeters, and the same busy
  users among them.  Two authors who share busy users only are as similar as their classes are, so
  the ``k + 1`` smallest ids of each class hold all that a top-k can need from it.

Every pair is in one of the two parts, and the limit between them changes the cost, not the result.

A few small rows make very many pairs here, which the size of the rows doesn't tell Spark.  So the
pairs are counted beforehand, and dealt over so many tasks that each has a bounded number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.session import checkpoint_dir

# Users who retweet more authors than this are busy.
BUSY = 100
# About how many pairs one task makes or counts.
TASK_PAIRS = 1_000_000


def _first(rows: DataFrame, by: str, order: list, k: int) -> DataFrame:
    ranked = rows.select("*", F.row_number().over(Window.partitionBy(by).orderBy(*order)).alias("rank"))
    return ranked.where(F.col("rank") <= k)


def _tasks(pairs: int | None) -> int:
    return (pairs or 0) // TASK_PAIRS + 1


def _shared_users(of_class: DataFrame) -> DataFrame:
    """``(class, other_class, shared)`` for all classes with a common user, each with itself too.

    The pairs of a user with many classes are made in several parts.
    """
    counts = of_class.groupBy("user").agg((F.count("*") * F.count("*")).alias("pairs"))
    counts = counts.withColumn("parts", F.floor(F.col("pairs") / TASK_PAIRS) + 1).checkpoint()
    tasks = _tasks(counts.agg(F.sum("pairs")).first()[0])
    rows = of_class.join(counts, "user")
    one = rows.select("user", F.pmod(F.xxhash64("class"), "parts").alias("part"), "class")
    every = rows.select("user", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("class").alias("other_class"))
    pairs = one.repartition(tasks, "user", "part").join(every.repartition(tasks, "user", "part"), ["user", "part"])
    return pairs.repartition(tasks, "class", "other_class").groupBy("class", "other_class").agg(F.count("*").alias("shared"))


def _similarity(own: str, other: str):
    return F.col("shared") / (F.col(own) + F.col(other) - F.col("shared"))


def similar_authors(links: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """``(author_id, rank, similar_author_id, shared, similarity)``: the k most similar authors of each.

    ``links`` holds ``(author, user)``, repeats not counting.  ``similarity`` is the number of shared
    users over that of all users of either author; ties go to the smaller id.  Authors who share no
    user with anyone give no rows.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("author", "user").where("author IS NOT NULL AND user IS NOT NULL").distinct().checkpoint()
    degrees = links.groupBy("user").agg((F.count("*") > busy).alias("busy"), F.count("*").alias("degree")).checkpoint()
    links = links.join(degrees.select("user", "busy"), "user").checkpoint()

    mine = F.when(F.col("busy"), F.col("user"))
    authors = links.groupBy("author").agg(
        F.count("*").alias("size"),
        F.count(mine).alias("n"),
        *[F.bit_xor(F.when(F.col("busy"), F.xxhash64("user", F.lit(seed)))).alias(f"h{seed}") for seed in (1, 2)],
    )
    # A class goes by the smallest id in it; authors without busy users have none.
    name = F.when(F.col("n") > 0, F.concat_ws(":", "size", "n", "h1", "h2")).otherwise(F.col("author").cast("string"))
    authors = authors.select("author", "size", "n", name.alias("name")).checkpoint()
    classes = authors.where("n > 0").groupBy("name").agg(F.min("author").alias("class"))
    authors = authors.join(classes, "name", "left").select("author", "size", "class").checkpoint()

    # Classes: their busy users are those of any member, here the smallest.
    members = _first(authors.where("class IS NOT NULL"), "class", [F.col("author")], k + 1).checkpoint()
    of_class = links.where("busy").join(members.where("rank = 1"), "author").select("class", "user").checkpoint()
    alike = _shared_users(of_class).checkpoint()
    theirs = members.select(F.col("class").alias("other_class"), F.col("author").alias("other"), F.col("size").alias("other_size"))
    sizes = members.where("rank = 1").select("class", "size")
    near = alike.join(theirs, "other_class").join(sizes, "class")
    near = near.repartition(_tasks((k + 1) * alike.count()), "class")
    near = _first(near, "class", [_similarity("size", "other_size").desc(), F.col("other")], k + 1)
    by_class = authors.join(near.select("class", "other", "other_size", "shared"), "class").where("author != other")

    # Ordinary users: pairs of their authors, and the busy users that the two share besides.
    made = degrees.where("NOT busy").agg(F.sum(F.col("degree") * F.col("degree"))).first()[0] or 0
    ordinary = links.where("NOT busy").select("user", "author").repartition(_tasks(made), "user")
    pairs = ordinary.join(ordinary.withColumnRenamed("author", "other"), "user").where("author < other")
    pairs = pairs.repartition(_tasks(made // 2), "author", "other").groupBy("author", "other").agg(F.count("*").alias("counted"))
    others = authors.select(F.col("author").alias("other"), F.col("size").alias("other_size"), F.col("class").alias("other_class"))
    pairs = pairs.join(authors, "author").join(others, "other").join(alike, ["class", "other_class"], "left")
    pairs = pairs.withColumn("shared", F.col("counted") + F.coalesce("shared", F.lit(0)))
    sides = [("author", "size", "other", "other_size"), ("other", "other_size", "author", "size")]
    both = F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(side, sides[0])], "shared") for side in sides])

    # A pair of both parts has its true count in the second, which is the greater.
    found = by_class.select("author", "size", "other", "other_size", "shared").unionByName(pairs.select(F.inline(both)))
    found = found.repartition(_tasks(made + (k + 1) * authors.where("class IS NOT NULL").count()), "author")
    found = found.groupBy("author", "size", "other", "other_size").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", _similarity("size", "other_size"))
    top = _first(found, "author", [F.desc("similarity"), F.col("other")], k)
    return top.select(F.col("author").alias("author_id"), "rank", F.col("other").alias("similar_author_id"), "shared", "similarity")
