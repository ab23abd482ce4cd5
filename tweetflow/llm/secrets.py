"""Secrets in texts: known formats, and strings that look random.

Any long string of letters, digits and a few symbols is a candidate.  A window slides over
it, and the Shannon entropy of the window's characters is kept current by adding and
removing one character's count at a time.  A candidate is a secret if its highest window
entropy reaches the limit for its class of characters and no allow-list pattern fits it.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.spans import located, summary

# Repetitions are possessive: nothing that follows could use what they give back.
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
BASE = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20

# Least window entropy, in bits per character, by class of characters.  The limits for letters
# find nine in ten random strings of 32 letters; few words and names of 20 letters reach them.
ENTROPY_LIMITS = {"hex": 2.9, "digits": 3.6, "one_case": 3.64, "letters": 3.97, "joined": 4.1}
_CLASSES = {
    "hex": "^[0-9a-fA-F]+$",
    "digits": "[0-9]",
    "one_case": "^(?:[A-Za-z][a-z]+|[A-Z]+)$",
    "letters": "^[A-Za-z]+$",
    "joined": "",  # words with signs between them
}

# Strings that look random but are public: placeholders, checksums and ids named as such.
ALLOWED = r"(?i)example|placeholder|x{6}|0123456789|abcdefghij|(.)\1{7}"
ALLOWED_BEFORE = r"(?i)(?:sha-?(?:1|256|512)|md5|checksum|digest|commit|uuid|integrity)[\"']?\s*[:=-]?\s*[\"']?$"


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``window`` consecutive characters (all, if fewer).

    With ``s`` the sum of ``n log2 n`` over the counts ``n`` in a window of ``w`` characters,
    the entropy is ``log2 w - s / w``, so the lowest ``s`` is looked for.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        chars = state["chars"]
        inside = F.slice(chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        new, old = F.get(chars, i - 1), F.get(chars, i - 1 - window)
        full = i > window
        leaving = F.when(full, F.size(F.filter(inside, lambda c: c == old))).otherwise(0)
        entering = F.size(F.filter(inside, lambda c: c == new)) - F.when(full & (new == old), 1).otherwise(0)
        s = state["s"] - weight(leaving) + weight(leaving - 1) + weight(entering + 1) - weight(entering)
        # While the first window fills, the sum so far counts; from then on the lowest one.
        low = F.when(i <= window, s).otherwise(F.least(state["low"], s))
        return F.struct(chars.alias("chars"), s.alias("s"), low.alias("low"))

    start = F.struct(F.split(text, "").alias("chars"), F.lit(0.0).alias("s"), F.lit(0.0).alias("low"))
    size = F.least(F.char_length(text), F.lit(window)).cast("double")
    return F.aggregate(F.sequence(F.lit(1), F.char_length(text)), start, step, lambda s: F.log2(size) - s["low"] / size)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    Base kinds are assignments of 12 characters or more, access keys of 18 or more and
    hexadecimal strings of 16 or more; the kind ``entropy`` adds candidates that look random.
    Overlapping spans of different kinds all stay.  A null or empty text has none.
    """
    found = located(docs, {**BASE, "entropy": _CANDIDATE})
    value = F.col("found")
    limit = F.coalesce(*[F.when(value.rlike(pattern), F.lit(ENTROPY_LIMITS[kind])) for kind, pattern in _CLASSES.items()])
    random = value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & ~F.col("before").rlike(ALLOWED_BEFORE)
    valid = (
        F.when(F.col("kind") == "assign", F.length(F.regexp_extract("found", _ASSIGN, 1)) >= 12)
        .when(F.col("kind") == "access", F.length("found") >= 18)
        .when(F.col("kind") == "hex", F.lit(True))
        .otherwise(F.when(random, peak_entropy(value) >= limit).otherwise(False))
    )
    return summary(found.withColumn("found", F.when(value.isNotNull() & valid, value)), list(BASE), ["entropy"])
