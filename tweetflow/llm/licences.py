"""Licence texts and notices in documents, found by canonical digests.

A text is reduced to a canonical form: lower case, no copyright lines, equivalent spellings
made one, punctuation and spacing dropped.  Its digest is then joined with the digests of
known licence texts.  Whole documents and their single lines are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetflow.llm.known_licences import known_texts

# Spellings that licence lists treat as equal.
SPELLINGS = {"licence": "license", "https://": "http://", "(c)": "©"}
# The same for several words, between which a line may end.
PHRASES = {"sub license": "sublicense", "non commercial": "noncommercial", "copyright owner": "copyright holder"}

# Up to this many known digests (about 100 MB) go to every task; more are joined by shuffling.
BROADCAST_DIGESTS = 1_000_000

# Lines that only name the holder, also inside a comment block.  Sentences of a licence that
# happen to wrap before "copyright" stay, as do the blanks to fill in and the notice of the
# Free Software Foundation, which are part of the texts.
_COPYRIGHT_LINE = (
    r"(?m)^[ \t/*#;-]*+(?:(?i:copyright)\b(?!(?i:.*(?:\byear\b|yyyy|19yy)|[^\n]{0,60}\bfree software|\s(?:holder|owner|notice|licen|law)))"
    r"(?:[\s:,]*(?i:\(c\)|©|[0-9]|<|\[)|\s+(?:by\s+|the\s+)?[A-Z])|(?i:©|\(c\))[\s,]*[0-9]).*$|^[ \t/*#;-]*+(?i:(?:all )?rights reserved)\.?$"
)


# What separates words, unless it is the one space that would replace it.
_GAP = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}]+"


def canonical_form(text: Column | str) -> Column:
    """Lower-case words with single spaces between, without copyright lines."""
    form = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " "))
    for spelling, usual in SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(usual))
    return _usual_phrases(F.trim(F.regexp_replace(form, _GAP, " ")))


def _usual_phrases(form: Column) -> Column:
    for phrase, usual in PHRASES.items():
        form = F.replace(form, F.lit(phrase), F.lit(usual))
    return form


def canonical_digest(text: Column | str) -> Column:
    """SHA-256 of the canonical form; null where nothing of the text is left."""
    form = canonical_form(text)
    return F.when(form != "", F.sha2(form, 256))


def known_digests(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of the built-in texts; more can be added by ``union``."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return known.select(canonical_digest("text").alias("digest"), "licence").where("digest IS NOT NULL")


def licence_scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: ``whole_text`` (the licence it is, or null), ``n_notices`` and ``licences``.

    ``n_notices`` counts lines that are a licence notice, repeats included; ``licences`` lists
    every licence found, sorted and comma-joined.  Null and empty texts have none.  Where
    several licences share a digest, the document has all of them and ``whole_text`` is the
    first by name.
    """
    names = known.groupBy("digest").agg(F.array_sort(F.collect_set("licence")).alias("names"))
    if names.limit(BROADCAST_DIGESTS + 1).count() <= BROADCAST_DIGESTS:
        names = F.broadcast(names)
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), canonical_form), lambda form: form != "")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", lines.alias("lines"))
    # Only phrases reach across a line break, so the forms of the lines make up that of the text.
    whole = F.struct(F.lit(True).alias("whole"), _usual_phrases(F.array_join("lines", " ")).alias("form"))
    parts = F.concat(F.array(whole), F.transform("lines", lambda form: F.struct(F.lit(False).alias("whole"), form.alias("form"))))
    parts = docs.select("row", "doc_id", F.explode(parts).alias("p")).select("row", "doc_id", "p.whole", F.sha2("p.form", 256).alias("digest"))
    found = parts.join(names, "digest", "left").where("whole OR names IS NOT NULL")
    notice = F.expr("NOT whole AND names IS NOT NULL").cast("bigint")
    per_doc = found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.get("names", F.lit(0)))).alias("whole_text"),
        F.sum(notice).alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))), ",").alias("licences"),
    )
    return per_doc.drop("row")
