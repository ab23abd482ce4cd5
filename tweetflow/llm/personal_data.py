"""Personal data in texts: checked formats, and spans that boosted trees select.

Generators with high recall propose spans that may overlap: anything like a number with
separators, and anything like an address.  Gradient-boosted trees score each by its format
and its surroundings.  They learn from the corpus itself: a proposal is an example of
personal data where a strict format check accepts an overlapping span, and a counterexample
where it clearly is something else, such as a date or a version.  Accepted spans also serve
as people write them less strictly: numbers without country code, addresses with the sign
spelled out.  All other proposals are unclear; the trees decide on them and never learn from
them.  The threshold is set on documents that the trees were not fitted to, as the lowest
score from which on ``PRECISION`` of the clear proposals are examples.  Everything runs as
DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.llm.spans import located, summary
from tweetflow.llm.storage import stored

# Possessive repetitions keep long runs linear.  An address can only begin where its run of
# characters does, or right after the address before it.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PROPOSALS = {
    "number": r"(?:\+|\()?[0-9](?:[\x20().:/-]{0,3}[0-9]){5,}+",
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:\x20?(?:@|(?i:\(at\)|\[at\]))\x20?|\x20at\x20(?=[A-Za-z0-9-]++\x20dot\x20))"
    r"[A-Za-z0-9_-]++(?:(?:\.|\x20?(?i:\(dot\)|\[dot\])\x20?|\x20dot\x20)[A-Za-z0-9_-]++)*+",
}
ADDED = "likely"

TRAINING_SPANS = 20_000
PRECISION = 0.95
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_CUES = r"(?i)(?:tel|phone|call|fax|mobile|mail|contact|write|reach|card|visa|account|iban|ssn|passport|born|address)\W*\w*\W*$"

# Numbers and addresses that are clearly no personal data, each as a whole.
_OTHER = {
    "date": r"\(?(?:[0-9]{4}(?<a>[./-])[0-9]{1,2}\k<a>[0-9]{1,2}|[0-9]{1,2}(?<b>[./-])[0-9]{1,2}\k<b>(?:19|20)[0-9]{2})(?:[\x20:.-]+[0-9]{1,2}(?::[0-9]{2}){1,2}(?:\.[0-9]+)?)?",
    "years": r"\(?(?:1[5-9]|20)[0-9]{2}\x20?[/-]\x20?(?:1[5-9]|20)[0-9]{2}",
    "time": r"[0-9]{1,2}(?::[0-9]{2}){2}(?:\.[0-9]+)?|[0-9]{1,2}:[0-9]{2}\x20?-\x20?[0-9]{1,2}:[0-9]{2}",
    "version": r"(?=(?:[0-9]+\.)*[0-9](?:\.|$))[0-9]{1,3}(?:\.[0-9]{1,3}){2,}",
    "decimal": r"[0-9]{1,2}\.[0-9]{4,}",
    "quantity": r"[1-9][0-9]{0,2}(?:[\x20.][0-9]{3})*[\x20.]000|[1-9][0-9]{0,2}0{4,}",
    "price": r"[0-9.]+\x20?@\x20?[0-9.]+",
    "mention": r"[^\x20@]+\x20@\x20?[A-Za-z0-9_-]+",
}
_LONGEST_OTHER = 64
_CARD_LIKE = r"^(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})$"


def _clearly_other() -> Column:
    """Whether a proposal that no accepted span overlaps is certainly no personal data."""
    found, number = F.col("found"), F.col("kind") == "number"
    failed = found.rlike(_CARD_LIKE) & ~F.call_function("luhn_check", F.regexp_replace("found", "[^0-9]", ""))
    in_word = number & (F.col("before").rlike("[A-Za-z_]$") | F.col("after").rlike("^[A-Za-z_]"))
    row_of_digits = number & (~found.rlike("[0-9]{2}") | found.rlike("^[0-9]{20,}$"))
    # Longer finds are several numbers in a row, and long repetitions would exhaust the stack.
    other = (F.length("found") <= _LONGEST_OTHER) & found.rlike(f"^(?:{'|'.join(_OTHER.values())})$")
    return F.coalesce(failed | in_word | row_of_digits | other, F.lit(False))


def _loosely_written(accepted: DataFrame) -> DataFrame:
    """Accepted phone numbers without country code, and addresses with their signs spelled out."""
    found, code = F.col("found"), r"^\+[0-9]{1,3}[\x20.-]+"
    national = F.regexp_replace("found", code, "")
    dashed = F.regexp_replace(F.regexp_replace(national, r"^\(", ""), r"[()\x20.]+", "-")
    spelled = F.concat(F.substring_index("found", "@", 1), F.lit(" [at] "), F.replace(F.substring_index("found", "@", -1), F.lit("."), F.lit(" [dot] ")))
    forms = F.when((F.col("kind") == "phone") & found.rlike(code), F.array(national, dashed)).when(
        F.col("kind") == "email", F.array(F.replace(found, F.lit("@"), F.lit(" (at) ")), spelled)
    )
    return accepted.withColumn("found", F.explode(forms)).withColumn("example", F.lit(1.0))


def _accepted() -> Column:
    found, kind = F.col("found"), F.col("kind")
    digits = F.regexp_replace("found", "[^0-9]", "")
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def _features(spans: DataFrame) -> DataFrame:
    """Format and surroundings of each span, as numbers."""

    def count(pattern: str) -> Column:
        return F.regexp_count("found", F.lit(pattern)).cast("double")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    groups = F.regexp_extract_all("found", F.lit("[0-9]+"), F.lit(0))
    columns = {
        "length": F.length("found").cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "groups": F.size(groups).cast("double"),
        "first_group": F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)).cast("double"),
        "dots": count(r"\."),
        "dashes": count("-"),
        "blanks": count(" "),
        "plus": flag(F.col("found").startswith("+")),
        "at": flag(F.col("found").contains("@")),
        "word_before": flag(F.col("before").rlike(r"\w$")),
        "word_after": flag(F.col("after").rlike(r"^\w")),
        "digit_near": flag(F.col("before").rlike(r"[0-9]\W{0,2}$") | F.col("after").rlike(r"^\W{0,2}[0-9]")),
        "cue_before": flag(F.col("before").rlike(_CUES)),
    }
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(spans.withColumns(columns)).drop(*columns)


def _threshold(scored: DataFrame) -> float:
    """Lowest score from which on the share of examples is at least ``PRECISION``; above 1 if none.

    Only clear proposals count, so what the trees add is not bounded by what was accepted.
    """
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(F.count("*").alias("n"), F.sum("example").alias("hits"))
    best, n, hits = 1.01, 0, 0
    for r in sorted(bins.collect(), reverse=True):  # at most 101 rows
        n, hits = n + r.n, hits + r.hits
        if hits >= PRECISION * n:
            best = r.bin / 100
    return best


def _likely(proposals: DataFrame, accepted: DataFrame) -> DataFrame:
    """The unclear proposals that the trees select; ``example`` is null where one is unclear."""
    half = F.xxhash64("doc_id", F.lit(5)) % 2 == 0
    order = [F.xxhash64("doc_id", "start", F.lit(6)), F.col("doc_id"), F.col("start"), F.col("kind"), F.col("found")]
    clear = proposals.where("example IS NOT NULL")
    examples = clear.unionByName(_loosely_written(accepted)).where(half)
    sample = stored(_features(examples.orderBy(*order).limit(TRAINING_SPANS)), "sample")
    if sample.select("example").distinct().count() < 2:
        return proposals.limit(0)
    trees = GBTClassifier(labelCol="example", maxIter=8, maxDepth=3, seed=1).fit(sample)
    scored = trees.transform(_features(proposals)).withColumn("score", vector_to_array("probability")[1])
    scored = stored(scored.drop("features", "rawPrediction", "probability", "prediction"), "scores")
    return scored.where(F.col("example").isNull() & (F.col("score") >= _threshold(scored.where(~half & F.col("example").isNotNull()))))


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.

    Base kinds are addresses, IPv4 numbers with parts up to 255, card numbers of 12 to 19
    digits with a valid check digit, and international phone numbers of 9 to 15 digits.  The
    kind ``likely`` adds the unclear proposals that the trees select; no base span overlaps
    them.  A null or empty text has no spans.  A corpus without examples of both sorts adds none.
    """
    found = located(docs, {**BASE, **_PROPOSALS})
    accepted = F.coalesce(F.col("found").isNotNull() & _accepted(), F.lit(False))
    spans = found.withColumn("accepted", accepted)
    # A proposal overlaps an accepted span if one that starts no later reaches beyond its
    # start, or the next one starts before its end.
    reach = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy("row").orderBy(F.col("start").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(F.col("accepted"), F.col("end"))).over(reach) > F.col("start")
    next_start = F.min(F.when(F.col("accepted"), F.col("start"))).over(onward) < F.col("end")
    overlapped = F.coalesce(reached, F.lit(False)) | F.coalesce(next_start, F.lit(False))
    spans = stored(spans.withColumn("example", F.when(overlapped, 1.0).when(_clearly_other(), 0.0)), "spans")
    proposals = spans.where(F.col("found").isNotNull() & F.col("kind").isin(list(_PROPOSALS)))
    likely = _likely(proposals, spans.where("accepted"))
    likely = likely.groupBy("row", "doc_id", "start").agg(F.max("end").alias("end"), F.first("found").alias("found"))
    kept = spans.where(F.col("kind").isin(list(BASE))).withColumn("found", F.when(F.col("accepted"), F.col("found")))
    columns = ["row", "doc_id", "kind", "start", "end", "found"]
    return summary(kept.select(columns).unionByName(likely.withColumn("kind", F.lit(ADDED)).select(columns)), list(BASE), [ADDED])
