"""Ranked search: the documents that match each of a set of query texts best.

Every task keeps the impact lists of its own documents: for each term, the documents that
hold it, from the highest impact on the score to the lowest.  A query is answered from them by
the Best Position Algorithm.  The next unread places of the query's lists are read together, and
each new document gets its whole score at once by direct access to its other terms, which marks
its places in all lists as seen.  A list's best position is the place up to which all are seen.
No document still unseen can score above the sum of the impacts at the best positions, so the
search stops when that sum is below the score of the last result, and goes on at equality.

A task passes on its best results only, and later documents have to beat them, so what is
shuffled depends on the numbers of queries and tasks, not of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetflow.llm.storage import stored
from tweetflow.llm.words import LETTER_OR_DIGIT, slices

# Pairs of query and term that are searched for at once; more queries are taken in several turns.
QUERY_TERMS = 1_000_000
# Places read from each list at first; each further reading takes twice as many.
FIRST_PLACES = 32


@dataclass
class Queries:
    """A block of queries: all their terms in ascending order, and each query's own."""

    terms: np.ndarray
    ids: list
    # Places in ``terms`` and numbers of occurrences, of each query.
    places: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        held = [np.array(r["terms"], dtype=np.int64) for r in rows]
        terms = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *held]))
        places = [np.searchsorted(terms, t) for t in held]
        return cls(terms, [r["item_id"] for r in rows], places, [np.array(r["times"], dtype=np.int64) for r in rows])


def _term_counts(batches: Iterator[pa.RecordBatch], key: str, known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms with their counts: all of them as hashes, or places in ``known``."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            words = texts.runs(LETTER_OR_DIGIT, lower=True)
            terms, text, sizes = words.hashes().view(np.int64), words.text_of(), words.counts()
            if known is not None:
                at = np.searchsorted(known, terms)
                hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == terms) if len(known) else at[:0]
                terms, text = at[hit], text[hit]
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])][: len(terms)])
            times = np.diff(np.r_[first, len(terms)])
            offsets = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (terms[first], times)]
            ids = batch.column(key).slice(done, len(texts))
            done += len(texts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *lists], [key, "size", "terms", "times"])


class ImpactLists:
    """The documents of one batch by term, highest impact first, and the terms of each document."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.first, self.terms, self.impacts = first, terms, impacts
        by_impact = np.lexsort((-impacts, terms))
        self.doc_at = np.repeat(np.arange(len(first) - 1), np.diff(first))[by_impact]
        self.impact_at = impacts[by_impact]
        self.place = np.empty(len(terms), dtype=np.int64)
        self.place[by_impact] = np.arange(len(terms))
        self.lists = np.searchsorted(terms[by_impact], np.arange(n_terms + 1))
        self.times = np.zeros(n_terms, dtype=np.int64)

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the batch's ``k`` best ones of at least ``to_beat``, ties included."""
        best, ends = self.lists[terms], self.lists[terms + 1]
        held = best < ends
        best, ends, times = best[held], ends[held], times[held]
        self.times[terms[held]] = times
        seen = np.zeros(len(self.place), dtype=bool)
        known = np.zeros(len(self.first) - 1, dtype=bool)
        docs, scores, count = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], FIRST_PLACES
        while len(best) and (times * self.impact_at[best]).sum() >= to_beat:
            new = self.doc_at[_ranges(best, np.minimum(best + count, ends))]
            new = np.unique(new[~known[new]])
            known[new] = True
            # Direct access: all terms of the new documents.
            sizes = self.first[new + 1] - self.first[new]
            at = _ranges(self.first[new], self.first[new + 1])
            seen[self.place[at]] = True
            gains = np.r_[0, np.cumsum(self.times[self.terms[at]] * self.impacts[at])]
            upto = np.r_[0, np.cumsum(sizes)]
            docs.append(new)
            scores.append(gains[upto[1:]] - gains[upto[:-1]])
            if sum(map(len, scores)) >= k:
                to_beat = max(to_beat, int(np.partition(np.concatenate(scores), -k)[-k]))
            # The places just read are all seen by now; more may follow them.
            best = np.minimum(best + count, ends)
            for i in np.flatnonzero(best < ends):
                ahead = seen[best[i] : ends[i]]
                best[i] += len(ahead) if ahead.all() else ahead.argmin()
            left = best < ends
            best, ends, times, count = best[left], ends[left], times[left], 2 * count
        self.times[terms] = 0
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        enough = scores >= max(to_beat, 1)
        return docs[enough], scores[enough]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after the other."""
    sizes = ends - starts
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - (upto - sizes), sizes)


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, k: int) -> Iterator[pa.RecordBatch]:
    nothing = np.zeros(0, dtype=np.int64)
    results = [(nothing, nothing)] * len(queries.ids)
    for batch in batches:
        sizes, terms, times = (batch.column(c) for c in ("size", "terms", "times"))
        first = terms.offsets.to_numpy().astype(np.int64)
        terms, times = (c.values.to_numpy()[first[0] : first[-1]] for c in (terms, times))
        first = first - first[0]
        doc_ids = batch.column("doc_id").to_numpy()
        norm = np.repeat(25 + 75 * sizes.to_numpy() * n_docs // n_words, np.diff(first))
        lists = ImpactLists(first, terms, weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm)), len(weights))
        for q, (scores, ids) in enumerate(results):
            docs, new = lists.search(queries.places[q], queries.times[q], k, int(scores[-1]) if len(scores) == k else 1)
            if len(docs):
                scores, ids = np.r_[scores, new], np.r_[ids, doc_ids[docs]]
                order = np.lexsort((ids, -scores))[:k]
                results[q] = scores[order], ids[order]
    items = np.repeat(np.arange(len(results)), [len(s) for s, _ in results])
    columns = [items, *(np.concatenate([nothing, *part]) for part in zip(*results, strict=True))] if results else [nothing] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "score", "doc_id"])


def _search_block(docs: DataFrame, queries: Queries, id_type: str, k: int) -> DataFrame:
    spark, known = docs.sparkSession, queries.terms
    postings = "doc_id bigint, size bigint, terms array<bigint>, times array<bigint>"
    held = stored(docs.mapInArrow(lambda it: _term_counts(it, "doc_id", known), postings).where("size > 0"), "postings")
    n_docs, n_words = held.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # At most one row for each term of these queries, whose number is bounded.
    counts = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding = np.zeros(len(known), dtype=np.int64)
    holding[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    named = held.where("size(terms) > 0 AND doc_id IS NOT NULL")
    found = named.mapInArrow(lambda it: _search(it, queries, weights, n_docs, n_words, k), "item bigint, score bigint, doc_id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(queries.ids)), f"item bigint, item_id {id_type}")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.  Terms are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  A score adds, for
    each term of the item, repeats included, a weight that falls with the number of documents
    that hold it, times a share that grows with its count in the document and shrinks with the
    document's length.  Only scores above 0 count; equal ones go by ``doc_id``.

    Null and empty texts match nothing.  Items that share an id are one query, with the terms
    of all their different texts.  Repeated documents each take a rank.  Documents without an
    id count in the weights, but can't be named in a result.  Terms are compared by 64-bit hash.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", "text").distinct()
    counts = f"item_id {id_type}, size bigint, terms array<bigint>, times array<bigint>"
    listed = texts.mapInArrow(lambda it: _term_counts(it, "item_id"), counts).selectExpr("item_id", "inline(arrays_zip(terms, times))")
    terms = stored(listed.groupBy("item_id", "terms").agg(F.sum("times").alias("times")), "query-terms")
    n_blocks = -(-terms.count() // QUERY_TERMS)
    result = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    for block in range(n_blocks):
        some = terms.where(F.expr(f"pmod(xxhash64(item_id), {n_blocks}) = {block}"))
        rows = some.groupBy("item_id").agg(F.collect_list(F.struct("terms", "times")).alias("pairs"))
        queries = Queries.of(rows.select("item_id", "pairs.terms", "pairs.times").collect())
        result = result.unionByName(_search_block(docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text"), queries, id_type, k))
    return result
