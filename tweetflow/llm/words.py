"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Whether a byte belongs to a word is looked up in a table of 256 entries, which is exact
for every word pattern that treats all non-ASCII characters alike.  Words get 64-bit
hashes from prefix sums, so no Python object is made per word.  Texts are taken in slices
of about ``SLICE_BYTES``; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
NOT_LINE_BREAK = ~byte_table((0x0A, 0x0A))
LETTER_OR_DIGIT = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        return self.up, self.down


_powers = _Powers()


@dataclass
class Slice:
    """Consecutive texts: their bytes, and where each text starts (one offset more than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        return np.diff(np.r_[0, np.cumsum(flags)][self.offsets])

    def runs(self, inside: np.ndarray, lower: bool = False) -> Runs:
        """Longest runs of bytes that ``inside`` (a table of 256) marks; none crosses two texts."""
        within = inside[self.data]
        first, last = within.copy(), within.copy()
        first[1:] &= ~within[:-1]
        last[:-1] &= ~within[1:]
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[filled] = within[filled]
        last[filled[1:] - 1] = within[filled[1:] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Runs(self, starts, ends, np.searchsorted(starts, self.offsets), lower)


@dataclass
class Runs:
    """Words (or lines) of a slice; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    texts: Slice
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    lower: bool

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        data = _LOWER[self.texts.data] if self.lower else self.texts.data
        up, down = _powers.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def windows(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``k`` consecutive words, by first word, and which of them stay in one text."""
        n = max(0, len(hashes) - k + 1)
        value = np.full(n, k, dtype=np.uint64)
        for i in range(k):
            value = value * np.uint64(_BASE) + hashes[i : i + n]
        end = np.repeat(self.first[1:], self.counts())[:n]
        return mixed(value), np.arange(n) + k <= end


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[Slice]:
    """The texts of an Arrow string column in order; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield Slice(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals an earlier one, and whether it occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return again, twice


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0
