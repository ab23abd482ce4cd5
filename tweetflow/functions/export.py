"""Rendering of tweets as export JSON lines and as report lines.

The export format is compact JSON with keys in a fixed order, integers unquoted and
exact, null keys left out, and these string escapes: quote and backslash; ``\\b \\f \\n
\\r \\t`` as short escapes; every other control character and the HTML-sensitive
characters ``' < > & =`` plus U+2028 and U+2029 as ``\\u`` with four lower-case hex
digits; everything else raw UTF-8.  ``to_json`` produces the structure, short escapes
and control escapes (with upper-case hex); two cheap passes finish the escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the export writes as \u escapes although JSON allows them raw: apostrophe,
# less-than, greater-than, ampersand, equals sign, line separator, paragraph separator.
HTML_SAFE_ESCAPES = [
    ("'", "\\u0027"),
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("=", "\\u003d"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
]

# Control characters whose \u escape has hex letters; to_json writes them upper-case.
_UPPER_HEX_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _lower_hex_escapes(line: Column) -> Column:
    """Lower-case the hex digits of real ``\\u`` escapes (an odd run of backslashes)."""
    fixed = line
    for code in _UPPER_HEX_CONTROLS:
        fixed = F.regexp_replace(
            fixed,
            r"(?<!\\)((?:\\\\)*)\\u" + code,
            "$1" + r"\\u" + code.lower(),
        )
    # Only lines holding a \u00 sequence can need the fix; the rest skip the regexes.
    return F.when(F.instr(line, "\\u00") > 0, fixed).otherwise(line)


def escape_like_export(json_text: Column) -> Column:
    """Apply the export escape rules to compact JSON text produced by ``to_json``."""
    out = json_text
    for raw, escaped in HTML_SAFE_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return _lower_hex_escapes(out)


def export_json(keys: list[tuple[str, str]]) -> Column:
    """One export JSON line from columns, given (output key, source column) pairs in order."""
    record = F.struct(*[F.col(src).alias(key) for key, src in keys])
    return escape_like_export(F.to_json(record))


def bigram_report_line(w1: Column, w2: Column, n: Column) -> Column:
    """``((w1,w2),n)`` with the words verbatim."""
    return F.concat(F.lit("(("), w1, F.lit(","), w2, F.lit("),"), n.cast("string"), F.lit(")"))


def leaderboard_report_line(tweet_json: Column, tweet_retweets: Column, user_retweets: Column) -> Column:
    """``(<tweet JSON>, Tweet retweets: n, User retweets: m)``."""
    return F.concat(
        F.lit("("),
        tweet_json,
        F.lit(", Tweet retweets: "),
        tweet_retweets.cast("string"),
        F.lit(", User retweets: "),
        user_retweets.cast("string"),
        F.lit(")"),
    )
