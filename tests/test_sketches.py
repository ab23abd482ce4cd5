"""Approximate results stay within their stated error against exact answers."""

from __future__ import annotations

from frames import tables

from tweetflow.plans import incremental, queries
from tweetflow.session import work_dir
from tweetflow.sources.archive import read_lines


def _within(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_users_estimate(spark):
    folder = tables("sf0.01")
    exact = {r.language: r.authors for r in queries.language_counts_by_kind(spark, folder).collect()}
    est = {r.language: r.authors_estimate for r in queries.approx_distinct_users_per_language(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_distinct_bigrams_estimate(spark):
    folder = tables("sf0.01")
    exact = {
        r.language: r.distinct_bigrams
        for r in queries.bigram_totals_per_language(spark, folder).collect()
        if r.distinct_bigrams > 0
    }
    est = {r.language: r.distinct_estimate for r in queries.approx_distinct_bigrams_per_language(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def _check_heavy_hitters(estimates, exact_counts, n_rows, k=10):
    e = 0.001 * n_rows
    ranked = sorted(exact_counts.values(), reverse=True)
    c = ranked[k - 1] if len(ranked) >= k else 0
    assert len(estimates) == min(k, len(exact_counts))
    for key, est in estimates.items():
        assert abs(est - exact_counts[key]) <= e
    for key, n in exact_counts.items():
        if n > c + 2 * e:
            assert key in estimates
        if n < c - 2 * e:
            assert key not in estimates


def test_approx_top_bigrams(spark):
    for dataset in ["sf0.001", "sf0.01"]:
        folder = tables(dataset)
        exact = {(r.w1, r.w2): r.n for r in queries.bigram_counts(spark, folder).collect()}
        est = {(r.w1, r.w2): r.n_estimate for r in queries.approx_top_bigrams(spark, folder).collect()}
        _check_heavy_hitters(est, exact, sum(exact.values()))


def test_approx_top_authors(spark):
    folder = tables("sf0.01")
    exact = {r.retweeted_user_id: r.user_retweets for r in queries.retweets_per_user(spark, folder).collect()}
    est = {
        r.retweeted_user_id: r.user_retweets_estimate
        for r in queries.approx_most_retweeted_authors(spark, folder).collect()
    }
    _check_heavy_hitters(est, exact, sum(exact.values()))


def test_audience_grows_the_same_however_shards_arrive(spark):
    lines = read_lines(spark, tables("sf0.01"))
    names = sorted(r.shard for r in lines.select("shard").distinct().collect())
    store = work_dir(spark, "audience-test")
    for part in (names[1::2], names[1::2], names[::2], names):  # smaller names come later, and some again
        incremental.summarise_new_shards(spark, lines.where(lines.shard.isin(part)), store)
    assert incremental.summarise_new_shards(spark, lines, store) == 0
    found = {(r.shard, r.language): r.authors_estimate for r in incremental.audience_growth(spark, store).collect()}
    seen, exact = {}, {}
    for r in queries.ingest_extended_table(spark, tables("sf0.01")).select("shard", "language", "user_id").orderBy("shard").collect():
        seen.setdefault(r.language, set()).add(r.user_id)
        exact[r.shard, r.language] = len(seen[r.language])
    assert found.keys() == exact.keys() and all(_within(found[k], exact[k]) for k in exact)
