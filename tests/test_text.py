"""Token rules and bigram expansion."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tweetflow.functions.text import EDGE_SYMBOLS, bigram_pairs, normalize_tokens, tokenize

# token, compat rule, clean rule
NORMALISATION = [
    ("CANCIÓN", "canción", "canción"),
    ("#Tag", "#tag", "#tag"),
    ("Wow!", "wow!", "wow!"),
    ("Hello,", "Hello", "hello"),
    ("-Hi.", "Hi.", "hi"),
    ("wait...", "wait..", "wait"),
    ("-", "", ""),
    ("a\nB", "ab", "ab"),
    ("A\nB,", "A\nB", "ab"),
    ("End.\n", "end.", "end"),
    ("\tX\r", "x", "x"),
    (",\tx", "\tx", "x"),
]

# text, compat bigrams in order
BIGRAMS = [
    ("", []),
    ("   ", []),
    ("solo", []),
    ("a\tb", []),
    (" De  la Casa ", [("de", "la"), ("la", "casa")]),
    ("la la la", [("la", "la"), ("la", "la")]),
    ("a - b", [("a", ""), ("", "b")]),
    ("Hello, World", [("Hello", "world")]),
    ("one\ntwo three", [("onetwo", "three")]),
    ("bravo ! #Tag", [("bravo", "!"), ("!", "#tag")]),
]


def _one_column(spark, values, name="w"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_token_rules(spark):
    df = spark.createDataFrame([([t],) for t, _, _ in NORMALISATION], "t array<string>")
    got = df.select(
        normalize_tokens(F.col("t"), "compat")[0].alias("compat"),
        normalize_tokens(F.col("t"), "clean")[0].alias("clean"),
    ).collect()
    for (token, compat, clean), row in zip(NORMALISATION, got):
        assert row.compat == compat, token
        assert row.clean == clean, token


def test_bigrams(spark):
    df = _one_column(spark, [t for t, _ in BIGRAMS], "text")
    pairs = df.select(bigram_pairs(normalize_tokens(tokenize(F.col("text")), "compat")).alias("p")).collect()
    for (text, expected), row in zip(BIGRAMS, pairs):
        assert [(p.w1, p.w2) for p in row.p] == expected, text
        assert [p.pos for p in row.p] == list(range(1, len(expected) + 1))


def test_tokenize_splits_on_space_only(spark):
    row = _one_column(spark, ["  a\tb  c\n d "], "text").select(tokenize(F.col("text")).alias("t")).first()
    assert row.t == ["a\tb", "c\n", "d"]


token_text = st.text(alphabet=st.sampled_from(list("aZé\t\n\r ,.;:-#!İΣ") + [chr(0), chr(31)]), max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.lists(token_text, min_size=1, max_size=6))
def test_clean_rule_is_idempotent(spark, tokens):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    once = df.select(normalize_tokens(F.col("t"), "clean").alias("t"))
    twice = once.select(normalize_tokens(F.col("t"), "clean").alias("t"))
    assert once.first().t == twice.first().t
    for token in once.first().t:
        assert not token or (token[0] not in EDGE_SYMBOLS and token[-1] not in EDGE_SYMBOLS)
