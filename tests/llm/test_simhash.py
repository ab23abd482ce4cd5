"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tweetflow.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    import re

    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], most: int = 4) -> dict[int, int]:
    """Smallest id reachable, by union-find over all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[k:] ^ values[k]) <= most):
            a, b = find(i), find(ids[k + j])
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_groups_match_brute_force(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == slow_components(prints)
    assert len(rows) == len(texts)


def clouds(seed: int, centres: int, each: int, flips: int) -> list[int]:
    """Distinct fingerprints around random centres, as signed numbers."""
    rng = np.random.default_rng(seed)
    out = set()
    for centre in rng.integers(0, 2**63, centres, dtype=np.uint64):
        for _ in range(each):
            x = int(centre)
            for b in rng.choice(64, rng.integers(0, flips + 1), replace=False):
                x ^= 1 << int(b)
            out.add(x)
    return [x - (1 << 64) if x >> 63 else x for x in sorted(out)]


@pytest.mark.parametrize("centres,each,flips", [(2, 3000, 5), (400, 6, 6)])
def test_index_connects_what_near_pairs_connect(spark, monkeypatch, centres, each, flips):
    monkeypatch.setattr(simhash, "LEAF", 256)  # so that nodes go on over many leaves and tasks
    values = clouds(3, centres, each, flips)
    prints = spark.createDataFrame(list(enumerate(values)), "id bigint, fingerprint bigint")
    groups = simhash.connected_components(simhash.fingerprint_links(prints))
    found = dict(enumerate(range(len(values)))) | {r.node: r.component for r in groups.collect()}
    assert found == slow_components({i: v % (1 << 64) for i, v in enumerate(values)})


def test_empty_table_and_null_ids(spark, docs):
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "only here is this text"), (None, "twice"), (4, "twice")], "doc_id bigint, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert found == {(None, None), (None, 4), (4, 4)}


def test_other_columns_and_partitions_do_not_matter(docs):
    wide = docs.withColumn("fingerprint", F.lit("x")).withColumn("id", F.lit(1)).repartition(2)
    assert set(simhash.near_duplicates(wide).collect()) == set(simhash.near_duplicates(docs).collect())
