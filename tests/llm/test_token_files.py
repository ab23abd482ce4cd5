"""Round trips of the packed format, and files against the tokenizer's own output."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus_texts import tables
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tweetflow.llm import token_files as tf
from tweetflow.llm.words import slices
from tweetflow.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 300_000), max_size=3000))
def test_pack_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    assert tf.unpack(*tf.pack(ids), len(ids)).tolist() == ids.tolist()


def test_pack_round_trip_of_all_widths():
    ids = np.random.default_rng(0).permutation(np.r_[np.arange(70_000), np.zeros(99, dtype=int)]).astype("<u4")
    packed = tf.pack(ids)
    assert tf.unpack(*packed, len(ids)).tolist() == ids.tolist()


def expected(texts, start=0):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        yield start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("block", [500, 1 << 20])
def test_files_hold_what_the_tokenizer_gives(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(tf, "BLOCK_IDS", block)
    path = work_dir(spark, "tokens-test")
    tf.write_token_files(docs, path, TOKENIZER)
    assert [tuple(r)[1:] for r in tf.read_token_files(spark, path).orderBy("doc_id").collect()] == list(expected(texts))


def test_stored_texts_and_special_ones(spark):
    odd = ["a<|endoftext|>b c", "é ́x 하 ᆫ", "İI ΑΣ Σ", "don't 'S it'll x", "\x00\x1c\x85 a"]
    texts = [r.text for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").select("text").limit(300).collect()] + odd
    path = work_dir(spark, "tokens-test")
    tf.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path, TOKENIZER)
    rows = tf.read_token_files(spark, path, checksums=True).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(s, n, zlib.crc32(b)) for s, n, b in expected(texts)]


def test_words_are_the_same_however_few_are_remembered(texts, monkeypatch):
    monkeypatch.setattr(tf, "KNOWN_WORDS", 50)
    encoder = tf.WordEncoder(TOKENIZER)
    some = [*texts[:40], "x" * 65, "X" * 65 + ",", "A.b,c. ,", "<|", "The<|THE", ".a", "a", ",b"]
    for _ in range(3):
        for part in (some[:30], some[30:]):
            (one,) = slices(pa.array(part, pa.string()))
            ids, lengths = encoder(one, 2)
            rows = [(n, t.tobytes()) for n, t in zip(lengths, np.split(ids, np.cumsum(lengths)[:-1]), strict=True)]
            assert rows == [r[1:] for r in expected(part)]


def test_rows_with_one_id_are_written_in_the_same_order(spark, texts):
    rows = [(i % 2 or None, t) for i, t in enumerate(texts)]
    starts = []
    for parts in (2, 5):
        path = work_dir(spark, "tokens-test")
        tf.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts), path, TOKENIZER)
        starts.append(sorted((r.start, r.doc_id, r.ids) for r in tf.read_token_files(spark, path).collect()))
    assert starts[0] == starts[1] and len(starts[0]) == len(texts)


def test_no_documents(spark, docs):
    path = work_dir(spark, "tokens-test")
    tf.write_token_files(docs.limit(0), path, TOKENIZER)
    assert tf.read_token_files(spark, path).count() == 0
