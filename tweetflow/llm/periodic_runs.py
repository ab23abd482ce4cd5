"""Periodic runs of words, such as a sentence said over and over, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, with its smallest
period, at least two periods and ``LEAST_WORDS`` words long, and as long as it can be.

Runs are found from suffix trees (Ukkonen) of the words and of their reversal.  The longest
common extension of two places is the depth of the lowest common ancestor of their leaves: a
range minimum over the tree's Euler tour, looked up in constant time.  Every run holds a
period that is the longest Lyndon word at its place, in the order of the words or in the
opposite one, so each place gives at most two candidates, which are extended both ways.

All words of a run lie in groups of ``LEAST_WORDS // 2`` words that the text holds twice, so
trees are built only for stretches of such groups; no run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tweetflow.llm.words import NOT_SPACE, Runs, covered, mixed, repeated, slices

LEAST_WORDS = 12

_SPACE = 0x20


class SuffixTree:
    """Suffix tree of a sequence of whole numbers from 1 on, for longest common extensions."""

    def __init__(self, letters: np.ndarray) -> None:
        self.letters = [*letters.tolist(), 0]  # the end mark occurs once and sorts first
        self._build()
        self._tour()

    def _build(self) -> None:
        """Ukkonen's algorithm: suffixes are added in the order of their ends, in linear time."""
        letters, width = self.letters, max(self.letters) + 1
        n = len(letters)
        starts, ends, links = [0], [0], [0]
        child_of: dict[int, int] = {}  # parent * width + first letter of the edge

        def new_node(start: int, end: int) -> int:
            starts.append(start)
            ends.append(end)
            links.append(0)
            return len(starts) - 1

        node = edge = length = waiting = 0
        for i, letter in enumerate(letters):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + letters[edge]
                child = child_of.get(key)
                if child is None:
                    child_of[key] = new_node(i, n)
                    inner = node
                else:
                    start = starts[child]
                    span = min(ends[child], i + 1) - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if letters[start + length] == letter:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = child_of[key] = new_node(start, start + length)
                    child_of[inner * width + letter] = new_node(i, n)
                    child_of[inner * width + letters[start + length]] = child
                    starts[child] = start + length
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        self.edges = child_of, width, np.subtract(ends, starts).tolist()

    def _tour(self) -> None:
        """Walk round the tree, noting leaves and the depth at which the walk turns between two."""
        child_of, width, lengths = self.edges
        del self.edges
        keys = np.fromiter(child_of.keys(), np.int64, len(child_of))
        order = np.argsort(keys)
        children = np.fromiter(child_of.values(), np.int64, len(child_of))[order].tolist()
        first = np.searchsorted(keys[order] // width, np.arange(len(lengths) + 1)).tolist()
        depths = [0] * len(lengths)
        leaves, turns, turn, ahead = [], [], 0, [0]
        while ahead:
            node = ahead.pop()
            if node < 0:  # not its parent's first child, so the walk turns at the parent
                node = -node
                turn = depths[node] - lengths[node]
            a, b = first[node], first[node + 1]
            depth = depths[node]
            if a == b:
                leaves.append(depth)
                turns.append(turn)
                continue
            for child in reversed(children[a + 1 : b]):
                depths[child] = depth + lengths[child]
                ahead.append(-child)
            depths[children[a]] = depth + lengths[children[a]]
            ahead.append(children[a])
        n = len(self.letters)
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[n - np.array(leaves)] = np.arange(n)
        self.least = [np.array(turns, dtype=np.int32)]  # least turn of 1, 2, 4, ... in a row
        while 2 << len(self.least) <= 2 * n:
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many letters are equal from places ``i`` and ``j`` on, which must differ."""
        low, high = np.minimum(self.rank[i], self.rank[j]) + 1, np.maximum(self.rank[i], self.rank[j]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(level), dtype=np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _next_smaller(values: list[int]) -> list[int]:
    """For each value the place of the next smaller one, or -1."""
    out, open_places = [-1] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` words, as rows of start, length and period, in that order."""
    letters = np.unique(words, return_inverse=True)[1] + 1
    n = len(letters)
    tree, reverse = SuffixTree(letters), SuffixTree(letters[::-1])
    i = np.tile(np.arange(n), 2)
    # A Lyndon word ends where the next smaller suffix starts; in the opposite order, the next greater.
    j = np.r_[_next_smaller(tree.rank.tolist())[:n], _next_smaller((-tree.rank).tolist())[:n]]
    possible = (j >= 0) & (2 * (j - i) <= n)
    i, j = i[possible], j[possible]
    starts, ends = i - reverse.common(n - i, n - j), j + tree.common(i, j)
    found = np.stack([starts, ends - starts, j - i], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least, 2 * found[:, 2])], axis=0)


def _candidates(words: Runs, hashes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the stretches of words that can hold runs; none crosses two texts."""
    size = least // 2
    grams, whole = words.windows(hashes, size)
    at = np.flatnonzero(whole)
    in_text = mixed(words.text_of()[at].astype(np.uint64) + np.uint64(1))
    again = at[repeated(grams[at] ^ in_text)[1]]
    inside = np.r_[False, covered(again, size, len(hashes)), False]
    edges = np.unique(np.r_[np.flatnonzero(inside[1:] != inside[:-1]), words.first])
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if end - start >= least and inside[start + 1]:
            yield start, end


def _joined(words: Runs, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by single spaces."""
    text, starts, ends = words.text_of()[kept], words.starts[kept], words.ends[kept]
    followed = np.r_[text[1:] == text[:-1], False][: len(text)]
    data = np.r_[words.texts.data, np.uint8(_SPACE)]
    data[ends[followed]] = _SPACE  # what follows a word is white space
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    np.subtract.at(change, ends + followed, 1)
    used = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    offsets = np.r_[0, np.cumsum(used)][words.texts.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words.texts), pa.py_buffer(offsets), pa.py_buffer(data[used]))


def _find_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            words = texts.runs(NOT_SPACE)
            hashes, first = words.hashes(), words.first
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            for start, end in _candidates(words, hashes, least):
                text = int(np.searchsorted(first, start, "right")) - 1
                for at, length, period in runs_of(hashes[start:end], least).tolist():
                    found[text].append({"start": start + at - int(first[text]), "length": length, "period": period})
                    change[start + at + period] += 1
                    change[start + at + length] -= 1
            kept = np.cumsum(change[:-1]) == 0
            columns = [batch.column("doc_id").slice(done, len(texts)), pa.array(found, kind), _joined(words, kept).cast(pa.string())]
            done += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    ``runs`` holds ``(start, length, period)`` in words, by start, then period.  ``collapsed``
    is the text without the repeats: words behind a run's first period are dropped, the others
    joined by one space.  Null and empty texts have no runs and an empty text.  Repeated rows
    and ids stay, each with its own result.  A text is handled whole by the task that reads it,
    in memory that grows in proportion to its periodic stretches.
    """
    found = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(lambda it: _find_runs(it, least), found)


def run_digests(found: DataFrame) -> DataFrame:
    """Sums up :func:`periodic_runs`: number of runs, the longest one, and digests of runs and texts.

    Of equally long runs the first counts, then the one with the smaller period; without runs
    its columns are null.  ``exponent_milli`` is how often it holds its period, in thousandths.
    """
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.selectExpr("*", f"{longest} AS longest").selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "-longest.start AS start",
        "longest.length AS length",
        "-longest.period AS period",
        "1000 * longest.length DIV -longest.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
