"""Mixing document sources to target weights, to exact word budgets.

Every document gets a random key by hash.  Within a source, documents are ranged by key and
taken from the smallest on until the source's budget is met; budgets above the source's size
repeat whole epochs first.  Running word counts are kept per key range, so a source with
most of the documents is summed by many tasks.  The range in which the budget ends is split
into smaller ones until it has few rows, and only these are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.llm.storage import stored
from tweetflow.operators.ranking import global_rank

MOST_EPOCHS = 3
# Rows of one source that a single task may order; a range with more is split into 4096.
ROWS_AT_ONCE = 100_000

# Rows go by ``key``, equal ones by ``spread``, then by ``row``, which is their own.
_ORDER = "struct(key, spread, row)"
# Both are 60-bit numbers with sign, read in digits of 12 bits; the first has the sign.
_DIGITS = [f"shiftright({name}, {bits})" + (" & 4095" if bits < 48 else "") for name in ("key", "spread") for bits in (48, 36, 24, 12, 0)]


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``weight`` and ``target`` to ``(source, source_size)``, one row per source.

    Sources weigh 1, 2, 3, 1, ... in code-point order, null last, and share the sum of all
    sizes by weight.  No target exceeds ``most_epochs`` times its source's size; what is cut
    off is shared among the others by weight, until none is above.
    """
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    ranked = stored(ranked.select("source", "source_size", ((F.col("place") - 1) % 3 + 1).alias("weight")), "sources")
    most = F.col("source_size") * most_epochs
    share = 0.0
    while True:
        full = most <= F.col("weight") * F.lit(share)
        open_weight, left = ranked.agg(F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.sum("source_size") - F.sum(F.when(full, most).otherwise(0))).first()
        if not open_weight or left / open_weight <= share:
            break
        share = left / open_weight
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(share))))


def _keyed(docs: DataFrame, kept: list[Column]) -> DataFrame:
    """``kept`` columns of each document with its source, size and keys, written out so that these stay."""
    rows = docs.select(*kept, "source", word_count("text").alias("size"), F.expr("shiftright(xxhash64(doc_id, text, 17L), 4)").alias("key"), F.monotonically_increasing_id().alias("row"))
    return stored(rows.withColumn("spread", F.shiftright(F.xxhash64("row"), 4)), "keyed")


def _cut_ranges(rows: DataFrame, budgets: DataFrame) -> tuple[DataFrame, int]:
    """The range of rows in which each source's budget ends, and how many digits of the keys name it.

    ``budgets`` holds ``(s, rest)``; the ranges add ``digits``, and ``before``, the sum of all sizes
    in front of them.
    """
    cuts = budgets.where("rest > 0").withColumns({"digits": F.expr("CAST(array() AS array<bigint>)"), "before": F.lit(0).cast("bigint")})
    for depth in range(1, len(_DIGITS) + 1):
        inside = rows.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (_digits(depth - 1) == F.col("digits")))
        sizes = inside.groupBy("s", "rest", "before", _digits(depth).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        upto = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        running = sizes.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(upto), F.lit(0)))
        found = stored(running.where("before < rest AND before + size >= rest"), "cut-ranges")
        cuts = found.select("s", "rest", F.col("range").alias("digits"), "before")
        if (found.agg(F.max("rows")).first()[0] or 0) <= ROWS_AT_ONCE:
            break
    return cuts, depth


def _digits(depth: int) -> Column:
    return F.expr(f"CAST(array({', '.join(_DIGITS[:depth])}) AS array<bigint>)")


def mixing_plan(rows: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Each source's size, target and cut, for ``rows`` with their keys.

    A row is taken ``epochs`` times, and once more if its place in the order is at most ``cut``.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(totals, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    sources = stored(sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size")), "sources")
    cuts, depth = _cut_ranges(rows, sources.select(F.col("source").alias("s"), "rest"))
    inside = rows.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (_digits(depth) == F.col("digits")))
    upto = Window.partitionBy("s").orderBy("key", "spread", "row")
    ended = inside.withColumn("end", F.col("before") + F.sum("size").over(upto))
    # The document across the budget's end is taken if that comes nearer to the budget.
    last = F.max(F.when(F.expr("end - size / 2 <= rest"), F.expr(_ORDER)))
    # Just in front of the range's first row, if none in it is taken.
    nothing = F.expr(f"transform(array(min({_ORDER})), r -> struct(r.key, r.spread, r.row - 1 AS row))[0]")
    cut = ended.groupBy("s").agg(F.coalesce(last, nothing).alias("cut"))
    plan = sources.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
    return stored(plan.select("source", "source_size", "target", "epochs", "cut"), "sources")


def _copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the ``plan`` of their source, and how many ``copies`` the mix takes."""
    joined = rows.join(sources.select(F.struct(*sources.columns).alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    once_more = F.coalesce((F.expr(_ORDER) <= F.col("plan.cut")).cast("bigint"), F.lit(0))
    return joined.withColumn("copies", F.col("plan.epochs") + once_more)


def mixing_counts(docs: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``taken`` is the number of words the mix takes from it, repeats counted.  Null and empty
    texts have size 0.  Of repeated rows as many are taken as the budget needs.
    """
    rows = _keyed(docs, [F.col("doc_id")])
    taken = _copies(rows, mixing_plan(rows, most_epochs))
    return taken.select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, whatever columns they have."""
    rows = _keyed(docs, [F.struct(*docs.columns).alias("document")])
    taken = _copies(rows, mixing_plan(rows.drop("document"), most_epochs))
    return taken.select("document", F.explode(F.expr("array_repeat(1, CAST(copies AS INT))"))).select("document.*")
