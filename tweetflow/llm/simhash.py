"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Two texts are linked when their 64-bit fingerprints differ in at most ``MAX_BITS`` bits.
The index finds every such pair of distinct fingerprints without comparing all pairs:

* Upper nodes are masked bit patterns: two of six bit blocks.  Four differing bits leave at
  least two blocks untouched, so linked fingerprints share an upper node.
* Below a node, fingerprints are sorted by Gray rank, which puts similar ones side by side,
  and cut into leaves of at most ``LEAF`` and twigs of ``TWIG``.  Each records the bits that
  all its members share.
* Two leaves or twigs whose shared bits already differ in more than ``MAX_BITS`` places are
  skipped whole.

The index is sorted by range, so a node with a large part of all fingerprints is spread
over many tasks.  Each comparison returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.components import connected_components
from tweetflow.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
LEAF = 2048
TWIG = 16

_BLOCK_WIDTHS = (11, 11, 11, 11, 10, 10)
_LINKS = "a bigint, b bigint"
_LEAVES = "node int, pattern bigint, leaf bigint, mask bigint, shared bigint, members binary, ids binary"


def _node_masks() -> list[int]:
    """Masks of every two of the six blocks, as signed 64-bit numbers."""
    blocks, at = [], 0
    for width in _BLOCK_WIDTHS:
        blocks.append(((1 << width) - 1) << at)
        at += width
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts, ends[shingle_words - 1 :], strict=False)] or [digest(joined, 42)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
    whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte, which adds up fastest
    ones = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0)
    return np.packbits(2 * ones > len(bits)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text column, as a signed number.

    A-Z are lower-cased; a shingle is ``shingle_words`` words between ASCII white space,
    joined by spaces, and its hash is XXH64 with seed 42.  A shorter text is one shingle.  A
    null or empty text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        texts = pc.fill_null(column, "").cast(pa.large_binary())
        prints = b"".join(_fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.frombuffer(prints, dtype=">i8").astype(np.int64))

    return simhash(text)


def _shared_bits(members: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group of consecutive members, the mask of bits they all share, and those bits."""
    ones, zeros = np.bitwise_and.reduceat(members, starts), np.bitwise_and.reduceat(~members, starts)
    return ones | zeros, ones


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after uniting the groups of linked members ``a`` and ``b`` (smallest index wins)."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def linked_within(members: np.ndarray, run: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to, inside its run.

    ``run`` numbers the groups of consecutive members that are compared with each other.
    """
    label = np.arange(len(members))
    if not len(members):
        return label
    members = members.view(np.uint64)  # bit counts of negative numbers would be those of their absolute values
    new_run = np.r_[True, run[1:] != run[:-1]]
    position = np.arange(len(members)) - np.maximum.accumulate(np.where(new_run, np.arange(len(members)), 0))
    starts = np.flatnonzero(position % TWIG == 0)
    sizes, of = np.diff(np.r_[starts, len(members)]), run[starts]
    mask, shared = _shared_bits(members, starts)
    left = np.flatnonzero((sizes > 1) | np.r_[of[1:] == of[:-1], False])
    step = 0
    while len(left):
        right = left + step
        near = np.bitwise_count((shared[left] ^ shared[right]) & mask[left] & mask[right]) <= max_bits
        for part in np.array_split(np.flatnonzero(near), len(left) * TWIG * TWIG // (1 << 21) + 1):
            i, j = left[part], right[part]
            a = starts[i][:, None, None] + np.arange(TWIG)[None, :, None]
            b = starts[j][:, None, None] + np.arange(TWIG)[None, None, :]
            real = (np.arange(TWIG)[None, :, None] < sizes[i][:, None, None]) & (np.arange(TWIG)[None, None, :] < sizes[j][:, None, None])
            a, b = np.broadcast_arrays(a, b)
            a, b = a[real], b[real]
            close = (label[a] != label[b]) & (np.bitwise_count(members[a] ^ members[b]) <= max_bits)
            label = _joined(label, a[close], b[close])
        step += 1
        left = left[left + step < len(starts)]
        left = left[of[left] == of[left + step]]
    return label


def _index_partition(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links inside each leaf, and the leaves of nodes that may go on in another leaf.

    Rows come sorted by node, pattern and Gray rank.  At most one unfinished leaf is kept
    between batches.
    """
    columns = ["node", "pattern", "members", "ids"]
    empty_leaf = dict.fromkeys(["node", "pattern", "leaf", "mask", "shared", "members", "ids"])
    rest, cut, serial = pd.DataFrame(columns=columns), True, TaskContext.get().partitionId() << 32

    def finish(rows: pd.DataFrame, first_goes_on: bool, last_goes_on: bool) -> Iterator[pd.DataFrame]:
        nonlocal serial
        members, ids = rows["members"].to_numpy(np.int64), rows["ids"].to_numpy(np.int64)
        node, pattern = rows["node"].to_numpy(np.int64), rows["pattern"].to_numpy(np.int64)
        new = np.r_[True, (node[1:] != node[:-1]) | (pattern[1:] != pattern[:-1])]
        bucket = np.cumsum(new) - 1
        position = np.arange(len(rows)) - np.flatnonzero(new)[bucket]
        leaf_starts = np.flatnonzero(position % LEAF == 0)
        leaf = np.cumsum(position % LEAF == 0) - 1
        label = linked_within(members, leaf, max_bits)
        links = pd.DataFrame({"a": ids, "b": ids[label]})
        yield links[links["a"] != links["b"]].assign(**empty_leaf)
        several = np.bincount(bucket)[bucket[leaf_starts]] > LEAF
        several |= (first_goes_on & (bucket[leaf_starts] == 0)) | (last_goes_on & (bucket[leaf_starts] == bucket[-1]))
        ends = np.r_[leaf_starts[1:], len(rows)]
        mask, shared = _shared_bits(members, leaf_starts)
        for k in np.flatnonzero(several):
            s, e = leaf_starts[k], ends[k]
            serial += 1
            yield pd.DataFrame([{"a": None, "b": None, "node": node[s], "pattern": pattern[s], "leaf": serial, "mask": mask[k], "shared": shared[k], "members": members[s:e].tobytes(), "ids": ids[s:e].tobytes()}])

    for batch in batches:
        rows = pd.concat([rest, batch[columns]], ignore_index=True) if len(rest) else batch[columns].reset_index(drop=True)
        if not len(rows):
            continue
        last = (rows["node"] == rows["node"].iloc[-1]) & (rows["pattern"] == rows["pattern"].iloc[-1])
        begin = len(rows) - int(last.sum())
        keep = begin + int(last.sum()) // LEAF * LEAF  # whole leaves of the last node can go now
        if keep:
            yield from finish(rows[:keep], cut, keep > begin)
            cut = keep > begin
        rest = rows[keep:].reset_index(drop=True)
    if len(rest):
        yield from finish(rest, cut, True)


def _compare_leaves(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between the members of two leaves of one node."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            members = np.frombuffer(row.members + row.other_members, dtype=np.int64)
            ids = np.frombuffer(row.ids + row.other_ids, dtype=np.int64)
            label = linked_within(members, np.zeros(len(members), dtype=np.int64), max_bits)
            links = pd.DataFrame({"a": ids, "b": ids[label]})
            yield links[links["a"] != links["b"]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` (up to 4) apart.

    ``prints`` has distinct ``fingerprint`` values with an ``id`` each.  Chains of the links
    connect exactly what chains of near pairs connect, with far fewer rows than pairs.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4: six blocks leave two untouched up to 4 differing bits")
    nodes = F.explode(F.array(*[F.struct(F.lit(i).alias("node"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(_node_masks())]))
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):  # the inverse of x ^ (x >> 1)
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ranked = stored(prints.select("id", "fingerprint", rank.alias("rank")), "prints")
    index = ranked.select("id", "fingerprint", "rank", nodes.alias("n")).select("n.node", "n.pattern", "rank", F.col("fingerprint").alias("members"), F.col("id").alias("ids"))
    ordered = index.repartitionByRange("node", "pattern", "rank").sortWithinPartitions("node", "pattern", "rank")
    found = stored(ordered.mapInPandas(lambda it: _index_partition(it, max_bits), f"{_LINKS}, {_LEAVES}"), "leaves")
    leaves = found.where("leaf IS NOT NULL").drop("a", "b")
    others = leaves.select("node", "pattern", *[F.col(c).alias(f"other_{c}") for c in ("leaf", "mask", "shared", "members", "ids")])
    near = F.expr(f"leaf < other_leaf AND bit_count((shared ^ other_shared) & mask & other_mask) <= {max_bits}")
    pairs = leaves.join(others, ["node", "pattern"]).where(near).select("members", "ids", "other_members", "other_ids")
    across = pairs.mapInPandas(lambda it: _compare_leaves(it, max_bits), _LINKS)
    return found.where("a IS NOT NULL").select("a", "b").unionByName(across)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest ``doc_id``
    reachable over links.  Texts without words share fingerprint 0 and are linked like any
    others.  Rows with a null ``doc_id`` get the component of their fingerprint; one that only
    such rows have stays unlinked, with a null component.  Repeated rows give repeated results.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    # Copies meet here: one row per distinct fingerprint goes on, combined inside each task.
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    groups = connected_components(fingerprint_links(first.where("id IS NOT NULL"), max_bits))
    groups = groups.withColumnRenamed("node", "id")
    named = stored(first.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id")), "groups")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
