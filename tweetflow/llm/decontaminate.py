"""Finding benchmark passages in documents by winnowing.

Of every ``SPAN`` consecutive word 5-grams the one with the smallest hash is kept, in
documents and benchmark items alike.  Two texts that share ``WINDOW`` words in a row
therefore share a kept fingerprint.  The benchmark's fingerprints go to the tasks as a bit
table of fixed size; where a document's fingerprint may be among them, the hit is extended
to all windows of ``WINDOW`` words around it, and those are joined with the benchmark's
windows by 128-bit digest.  False positives of the bit table thus cost time, never a wrong
result, and no window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetflow.llm.storage import stored
from tweetflow.llm.words import LETTER_OR_DIGIT, Runs, slices

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
# The bit table takes 2 ** FILTER_BITS bits (16 MB) whatever the size of the benchmark.
FILTER_BITS = 27


def _kept(words: Runs, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints that winnowing keeps (all of equal minima)."""
    grams, whole = words.windows(hashes, GRAM)
    n = len(grams) - SPAN + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), grams[:0]
    least = grams[:n].copy()
    for i in range(1, SPAN):
        np.minimum(least, grams[i : i + n], out=least)
    inside = whole[SPAN - 1 :]  # the window's last gram ends in the text its first word is in
    inside = inside & (words.text_of()[:n] == words.text_of()[SPAN - 1 : SPAN - 1 + n])
    keep = np.zeros(len(grams), dtype=bool)
    for i in range(SPAN):
        keep[i : i + n] |= inside & (grams[i : i + n] == least)
    at = np.flatnonzero(keep)
    return at, grams[at]


def _digests(words: Runs, lower: bytes, starts: np.ndarray, length: int) -> list[bytes]:
    """128-bit digests of windows, taken over their words joined by spaces."""
    s, e = words.starts, words.ends
    return [xxhash.xxh3_128_digest(b" ".join([lower[s[i] : e[i]] for i in range(w, w + length)])) for w in starts.tolist()]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of the benchmark with its digest, and the fingerprints of longer items."""
    for batch in batches:
        ids, at = batch.column("item_id"), 0
        for texts in slices(batch.column("text")):
            words = texts.runs(LETTER_OR_DIGIT, lower=True)
            lower, hashes, counts = texts.data.tobytes().lower(), words.hashes(), words.counts()
            for length in range(1, WINDOW + 1):
                starts = np.flatnonzero(words.windows(hashes, length)[1])
                fits = counts[words.text_of()[starts]]
                starts = starts[(fits == length) if length < WINDOW else (fits >= WINDOW)]
                if len(starts):
                    items = ids.take(pa.array(at + words.text_of()[starts]))
                    columns = [items, pa.array(_digests(words, lower, starts, length), pa.binary()), pa.array(np.full(len(starts), length, dtype=np.int32)), pa.array(words.windows(hashes, length)[0][starts].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "digest", "length", "gram"])
            kept = _kept(words, hashes)[1].view(np.int64)
            none = [pa.nulls(len(kept), ids.type), pa.nulls(len(kept), pa.binary()), pa.nulls(len(kept), pa.int32())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(kept)], ["item_id", "digest", "length", "gram"])
            at += len(texts)


def _bit_table(grams: DataFrame) -> np.ndarray:
    """Bits set at the leading ``FILTER_BITS`` bits of each hash; at most 2**21 words reach the driver."""
    place = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    cells = grams.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 AS INT))")).alias("bits"))
    rows = cells.toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    table[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _maybe(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = grams >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, dtype=np.int64)]).astype(np.int64)


def _by_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passages by the set of items that they occur in: ``(digest, items_key)`` and ``(items_key, item_id)``.

    However many passages a thousand items share, the thousand are listed once.
    """
    passages = stored(items.where("digest IS NOT NULL").select("item_id", "digest").distinct(), "items")
    hashes = [F.hex(F.bit_xor(F.xxhash64("item_id", F.lit(seed)))) for seed in (1, 2)]
    keyed = stored(passages.groupBy("digest").agg(F.concat_ws(":", F.count("*"), *hashes).alias("items_key")), "keys")
    one = keyed.groupBy("items_key").agg(F.min("digest").alias("digest"))
    return keyed, passages.join(one, "digest").select("items_key", "item_id")


def _item_lists(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Per distinct ``keys`` of ``hits``, the items behind them: ``keys``, ``n_items`` and ``items_sha256``."""
    keys = hits.select("keys").distinct().select("keys", F.explode("keys").alias("items_key"))
    found = keys.join(members, "items_key").groupBy("keys").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return found.select("keys", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that lie in passages of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.
    A passage is any ``WINDOW`` consecutive words of an item, or a whole shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (over the
    item ids as sorted, comma-joined strings) and ``contaminated``.

    Null and empty texts have no words and no hits; items without words occur nowhere.
    Repeated documents each get a row; an item given twice counts once.  Items with a null
    id mark words as hit but are not counted.
    """
    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, digest binary, length int, gram bigint"
    items = stored(benchmark.select("item_id", "text").mapInArrow(_item_windows, schema), "passages")
    passages, members = _by_items(items)
    short = [r["length"] for r in items.where(f"length < {WINDOW}").select("length").distinct().collect()]
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(items.where(f"length IS NULL OR length < {WINDOW}")))

    @F.arrow_udf("struct<n_words: bigint, hits: array<struct<start: int, length: int, digest: binary>>>")
    def candidates(column: pa.Array) -> pa.Array:
        counts, sizes, found = [], [], {"start": [], "length": [], "digest": []}
        for texts in slices(column):
            words = texts.runs(LETTER_OR_DIGIT, lower=True)
            hashes, of_word = words.hashes(), words.text_of()
            at, grams = _kept(words, hashes)
            at = at[_maybe(table.value, grams)]
            starts = np.unique((at[:, None] - np.arange(SPAN)[None, :]).ravel())
            starts = starts[starts >= 0]
            whole = words.windows(hashes, WINDOW)[1]
            starts = starts[starts < len(whole)]
            hits = [(starts[whole[starts]], WINDOW)]
            for length in short:
                grams, whole = words.windows(hashes, length)
                hits.append((np.flatnonzero(whole & _maybe(table.value, grams)), length))
            begin = np.concatenate([s for s, _ in hits])
            lengths = np.concatenate([np.full(len(s), n) for s, n in hits])
            lower = texts.data.tobytes().lower() if len(begin) else b""
            digests = [d for s, n in hits for d in _digests(words, lower, s, n)]
            order = np.argsort(begin, kind="stable")
            found["start"].append((begin - words.first[of_word[begin]])[order])
            found["length"].append(lengths[order])
            found["digest"] += [digests[i] for i in order]
            sizes.append(np.bincount(of_word[begin], minlength=len(texts)))
            counts.append(words.counts())
        hits = pa.StructArray.from_arrays([pa.array(_flat(found["start"]), pa.int32()), pa.array(_flat(found["length"]), pa.int32()), pa.array(found["digest"], pa.binary())], ["start", "length", "digest"])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(_flat(sizes))], pa.int32()), hits)
        return pa.StructArray.from_arrays([pa.array(_flat(counts)), lists], ["n_words", "hits"])

    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", candidates("text").alias("c"))
    scanned = stored(scanned.select("row", "doc_id", "c.n_words", "c.hits"), "scanned")
    matched = scanned.select("row", F.explode("hits").alias("h")).select("row", "h.*").join(passages, "digest")
    # Words covered by windows sorted by start: each adds what lies beyond the furthest end so far.
    union = """aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0), (s, x) -> named_struct(
        'n', s.n + greatest(0, x.start + x.length - greatest(x.start, s.upto)), 'upto', greatest(s.upto, x.start + x.length))).n"""
    hits = matched.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("items_key")).alias("keys"))
    hits = stored(hits.select("row", F.expr(union).alias("n_hit"), "keys"), "hits")
    hits = hits.join(_item_lists(hits, members), "keys", "left")
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
