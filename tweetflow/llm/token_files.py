"""Packed token files: documents as token ids in a compact binary layout.

A file is Parquet, so Spark commits it whole or not at all on any store, and holds blocks of
up to about ``BLOCK_IDS`` ids in ascending ``doc_id`` order.  Inside a block each id is
replaced by its frequency rank there, and a rank takes one to four bytes.  The lengths are
kept apart from the bytes, two bits per id and four to a control byte:

* ``codebook``: the block's distinct ids, most frequent first, as little-endian uint32;
* ``control``: for the ranks 4i to 4i + 3, their lengths less one, lowest bits first;
* ``data``: the ranks' bytes, lowest first;
* ``doc_ids``, ``lengths``: the documents and their numbers of ids;
* ``part``, ``part_start``: the writing task, and the ids it wrote before the block.

Parts follow each other in document order.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetflow.llm.words import NOT_SPACE, Runs, Slice, byte_table, slices

BLOCK_IDS = 1 << 20
# Encoded words that a worker process remembers before it starts anew.
KNOWN_WORDS = 1_000_000
# Bytes of the longest words that it remembers.
LONGEST_KNOWN = 64

_BLOCK = "part int, part_start bigint, doc_ids array<bigint>, lengths array<bigint>, codebook binary, control binary, data binary"
# Lengths of the four ranks that each control byte stands for.
_LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3).astype(np.uint8) + np.uint8(1)

_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A))
_POINT = byte_table((0x2C, 0x2C), (0x2E, 0x2E))

# Byte-level models write each byte as one visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _is_plain(word: bytes) -> bool:
    if word.isalpha():
        return word.islower()
    text = word.decode()
    return text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(codebook, control, data)`` of an array of ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    codebook = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[codebook] = np.arange(len(codebook))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    padded[: len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return codebook.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(codebook: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data, dtype=np.uint8)
    ranks = source[at].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(lengths > i)
        ranks[longer] |= source[at[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(codebook, dtype="<u4")[ranks] if n else np.zeros(0, dtype="<u4")


class WordEncoder:
    """Encodes texts word by word, remembering the words seen lately.

    For byte-level tokenizers that lower-case, drop white space and never join letters with other
    characters in a token.  The ids of a text are then those of its words in a row, whatever
    their case and with or without the comma or full stop behind them, and most words of a
    corpus are repeats.  Words of up to ``LONGEST_KNOWN`` bytes are looked up, by 64-bit hash, in
    an open-addressed table of numpy arrays, all words of many texts at once.
    """

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self._forget()

    def _forget(self) -> None:
        """Start with an empty table; ``word_at`` holds a word's number, or -1 in a free slot."""
        self.slots, self.known = 1 << (2 * KNOWN_WORDS - 1).bit_length(), 0
        self.keys, self.word_at = np.zeros(self.slots, dtype=np.uint64), np.full(self.slots, -1, dtype=np.int32)
        self.ids, self.starts = [np.zeros(0, dtype="<u4")], np.zeros(1, dtype=np.int64)

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash: its own, or the free one where it belongs."""
        slots = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        left = np.arange(len(slots))
        while len(left):
            at = slots[left]
            left = left[(self.word_at[at] >= 0) & (self.keys[at] != hashes[left])]
            slots[left] = (slots[left] + 1) % self.slots
        return slots

    def _add(self, hashes: np.ndarray, words: np.ndarray) -> None:
        """Remember new words, as far as half of the slots reach."""
        room = max(0, self.slots // 2 - self.known)
        hashes, words = hashes[:room], words[:room]
        self.known += len(hashes)
        while len(hashes):
            slots = self._slots_of(hashes)
            self.keys[slots], self.word_at[slots] = hashes, words
            missed = self.keys[slots] != hashes  # another new word took the same slot
            hashes, words = hashes[missed], words[missed]

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Encode words and give them the next numbers, which are returned."""
        # Lower-case letters alone need no normalising or splitting: the model itself takes them.
        plain = [_is_plain(w) for w in words]
        tokenize = self.tokenizer.model.tokenize
        others = iter(self.tokenizer.encode_batch_fast([w.decode() for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        signs = [w.decode() if w.isascii() else w.decode("latin-1").translate(_BYTE_SIGNS) for w in words]
        ids = [[t.id for t in tokenize(w)] if p else next(others).ids for w, p in zip(signs, plain, strict=True)]
        first = len(self.starts) - 1
        self.ids.append(np.fromiter(chain.from_iterable(ids), dtype="<u4"))
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)]
        return np.arange(first, first + len(words))

    def __call__(self, texts: Slice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)``: the ids of all texts in a row, each with ``end_id`` behind it, and their numbers."""
        if len(self.starts) > KNOWN_WORDS:
            self._forget()
        words, special = _words(texts)
        hashes, sizes = words.hashes(), words.ends - words.starts
        numbers = self.word_at[self._slots_of(hashes)].astype(np.int64)
        as_written = special[words.text_of()] if special.any() else np.zeros(len(hashes), dtype=bool)
        direct = as_written | (sizes > LONGEST_KNOWN)
        new = np.flatnonzero((numbers < 0) & ~direct)
        distinct, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        data = texts.data.tobytes()

        def spelled(some: np.ndarray) -> list[bytes]:
            return [data[s:e] for s, e in zip(words.starts[some].tolist(), words.ends[some].tolist(), strict=True)]

        added = self._encode([w.lower() for w in spelled(new[at])])
        self._add(distinct, added)
        numbers[new] = added[which]
        direct = np.flatnonzero(direct)
        numbers[direct] = self._encode([w if s else w.lower() for w, s in zip(spelled(direct), as_written[direct].tolist(), strict=True)])

        self.ids = [np.concatenate(self.ids)]
        starts, lengths = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        before = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[0][np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)]
        ends = before[words.first[1:]]
        return np.insert(ids, ends, end_id), np.diff(np.r_[0, ends]) + 1


def _words(texts: Slice) -> tuple[Runs, np.ndarray]:
    """The texts' words, parted before a comma or full stop behind a letter, and which texts hold special tokens.

    Special tokens are matched as they are written, so the words of such texts are left whole.
    """
    data = texts.data
    special = np.zeros(len(texts), dtype=bool)
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    special[np.searchsorted(texts.offsets, marks, "right") - 1] = True
    words = texts.runs(NOT_SPACE, lower=True)
    apart = np.r_[False, _LETTER[data[:-1]] & _POINT[data[1:]], False][: len(data) + 1]
    apart[texts.offsets] = False  # a new text starts there anyway
    cuts = np.flatnonzero(apart)
    cuts = cuts[~special[np.searchsorted(texts.offsets, cuts, "right") - 1]]
    starts, ends = (np.sort(np.r_[places, cuts], kind="stable") for places in (words.starts, words.ends))
    return Runs(texts, starts, ends, np.searchsorted(starts, texts.offsets), lower=True), special


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per worker process, which outlives the task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already use every core
    return WordEncoder(tokenizer_path)


def _write_blocks(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, part, start = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    size = 0

    def block() -> pa.RecordBatch:
        docs, lengths, ids = zip(*held, strict=True)
        row = [part, start, pa.concat_arrays(docs).to_pylist(), np.concatenate(lengths).tolist(), *pack(np.concatenate(ids))]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        names = ["part", "part_start", "doc_ids", "lengths", "codebook", "control", "data"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            ids, lengths = encode(texts, end_id)
            ends, first = np.r_[0, np.cumsum(lengths)], 0
            while first < len(texts):
                # Up to the document with which the block is full.
                last = min(len(texts), int(np.searchsorted(ends, ends[first] + BLOCK_IDS - size)))
                held.append((batch.column("doc_id").slice(done + first, last - first), lengths[first:last], ids[ends[first] : ends[last]]))
                size += int(ends[last] - ends[first])
                first = last
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    held, size = [], 0
            done += len(texts)
    if held:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` and write the ids to the new folder ``path``.

    ``tokenizer_path`` is a tokenizer file that every executor can read, for a tokenizer as
    :class:`WordEncoder` describes.  ``end_id`` follows each document.  Texts are shuffled once,
    by range of ``doc_id``, then encoded and packed where they arrive.  Null and empty texts
    have only the end id; null ids come first.  Repeated ids stay, side by side, in the order of a
    hash of their texts, by which one with very many rows is also split over tasks.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(lambda it: _write_blocks(it, tokenizer_path, end_id), _BLOCK).write.option("compression", "none").parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(row["lengths"])
            ids = unpack(row["codebook"], row["control"], row["data"], int(ends[-1]))
            pieces = np.split(ids, ends[:-1])
            columns = [
                pa.array([row["part"]] * len(pieces), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["part_start"] + ends - row["lengths"]),
                pa.array(row["lengths"], pa.int64()),
                pa.array([p.astype("<u4").tobytes() for p in pieces], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read_blocks(batches):
        sums = pa.array([zlib.crc32(p) for p in batch.column("ids").to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Documents of the token files in ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one.  ``ids`` holds little-endian
    unsigned 32-bit integers; with ``checksums`` there is their CRC-32, ``ids_crc32``, instead.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (s, n) -> s + n)")).alias("size"))
    # One row per writing task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    last = "ids_crc32 bigint" if checksums else "ids binary"
    docs = blocks.mapInArrow(_checksums if checksums else _read_blocks, f"part int, doc_id bigint, start bigint, n_tokens bigint, {last}")
    return docs.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", last.split()[0])
