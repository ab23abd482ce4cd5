"""Token and bigram expressions, written with Spark's higher-order array functions.

All of them run inside whole-stage code generation; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge symbols the bigram job strips from a token: comma, full stop, semicolon, colon
# and hyphen-minus.
EDGE_SYMBOLS = ",.;:-"

# Characters at or below U+0020, which trimming removes from both ends of a token.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def tokenize(text: Column) -> Column:
    """Split at every U+0020 space and drop empty pieces; tabs and line breaks stay."""
    return F.array_remove(F.split(text, " "), "")


def _trim_lower_join_lines(w: Column) -> Column:
    """Trim characters <= U+0020, lower-case, and delete line feeds and carriage returns."""
    return F.translate(F.lower(F.btrim(w, F.lit(CONTROL_AND_SPACE))), "\n\r", "")


def normalize_token_compat(w: Column) -> Column:
    """The bigram report's compatibility token rule, quirks included.

    A token starting with an edge symbol loses that one character; otherwise a token
    ending with one loses that one character; neither branch lower-cases.  Any other
    token is trimmed, lower-cased and has its line breaks deleted.
    """
    symbols = list(EDGE_SYMBOLS)
    first = F.left(w, F.lit(1))
    last = F.right(w, F.lit(1))
    return (
        F.when(first.isin(symbols), w.substr(F.lit(2), F.length(w)))
        .when(last.isin(symbols), F.left(w, F.length(w) - 1))
        .otherwise(_trim_lower_join_lines(w))
    )


def normalize_token_clean(w: Column) -> Column:
    """Trimmed, lower-cased, line breaks deleted, and every edge symbol stripped.

    Control characters, spaces and edge symbols are stripped from the ends together, so
    that a token like ",\\tx" ends as "x" and the rule is idempotent.
    """
    lowered = F.translate(F.lower(w), "\n\r", "")
    return F.btrim(lowered, F.lit(CONTROL_AND_SPACE + EDGE_SYMBOLS))


def normalize_tokens(tokens: Column, mode: str = "compat") -> Column:
    """Apply a token rule to every element of an array, keeping order and empties."""
    if mode == "compat":
        return F.transform(tokens, normalize_token_compat)
    if mode == "clean":
        return F.transform(tokens, normalize_token_clean)
    raise ValueError(f"unknown normalisation mode {mode!r}; use 'compat' or 'clean'")


def bigram_pairs(tokens: Column) -> Column:
    """Array of structs (pos, w1, w2) for adjacent tokens; pos counts from 1.

    A tweet of m tokens gives max(m - 1, 0) pairs.  The ``greatest`` guard keeps
    ``slice`` away from a negative length.
    """
    m = F.greatest(F.size(tokens) - 1, F.lit(0))
    firsts = F.slice(tokens, 1, m)
    seconds = F.slice(tokens, 2, m)
    pairs = F.arrays_zip(firsts.alias("w1"), seconds.alias("w2"))
    return F.transform(
        pairs,
        lambda p, i: F.struct((i + 1).alias("pos"), p["w1"].alias("w1"), p["w2"].alias("w2")),
    )
