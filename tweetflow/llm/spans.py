"""Where patterns match in texts, with DataFrame functions only.

``regexp_extract_all`` gives the matches and ``split`` what lies between them; running sums
of their lengths are the positions.  Only those lengths and a few characters of context are
shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT = 24


def located(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match of every pattern in ``text``, leftmost and non-overlapping per kind.

    Returns ``row`` (a number for each row of ``docs``), ``doc_id``, ``kind``, ``start`` and
    ``end`` (code points, end exclusive), ``found``, and up to ``CONTEXT`` characters
    ``before`` and ``after``.  One more line per row and kind, with a null ``found``, keeps
    rows without matches.  A null text is an empty one.
    """
    # Numbered before the rows multiply, so that all matches of a row share its number.
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, kinds = F.col("text"), []
    for kind, pattern in patterns.items():
        gaps = F.transform(
            F.split(text, pattern, -1),
            lambda p: F.struct(
                F.char_length(p).alias("length"), F.right(p, F.lit(CONTEXT)).alias("before"), F.left(p, F.lit(CONTEXT)).alias("after")
            ),
        )
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        kinds.append(F.struct(F.lit(kind).alias("kind"), F.arrays_zip(found.alias("found"), gaps.alias("gap")).alias("hits")))
    rows = docs.select("row", "doc_id", F.explode(F.array(*kinds)).alias("k"))
    rows = rows.select("row", "doc_id", "k.kind", F.posexplode("k.hits").alias("i", "hit"))
    order = Window.partitionBy("row", "kind").orderBy("i")
    length = F.coalesce(F.char_length("hit.found"), F.lit(0))
    return (
        rows.repartition("row")
        .withColumn("end", F.sum(F.col("hit.gap.length") + length).over(order))
        .select(
            "row", "doc_id", "kind", (F.col("end") - length).alias("start"), "end", "hit.found",
            F.col("hit.gap.before").alias("before"), F.lead("hit.gap.after").over(order).alias("after"),
        )
    )


def _if_equal(kind: str) -> Callable[[Column], Column]:
    return lambda k: F.when(k == kind, k)


def summary(spans: DataFrame, base: list[str], added: list[str]) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of them, and all spans as text.

    ``spans`` is what :func:`located` returns, with ``found`` null where a match was dropped.
    Spans read ``kind:start:end``, by start and then in the order of ``base`` and ``added``.
    """
    place = F.array_position(F.array(*[F.lit(k) for k in base + added]), F.col("kind"))
    span = F.when(F.col("found").isNotNull(), F.struct("start", place.alias("place"), "end", "kind"))
    listed = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))

    def joined(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_base = F.filter("spans", lambda s: s["place"] <= len(base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _if_equal(k)))).cast("bigint").alias(f"n_{k}") for k in base]
    return listed.select("doc_id", *counts, F.sha2(joined(of_base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
