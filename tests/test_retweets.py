"""The retweet leaderboard on a small hand-built archive."""

from __future__ import annotations

import json

from frames import lines_frame

from tweetflow.operators import ingest
from tweetflow.operators import retweets as rt
from tweetflow.plans import jobs

# tweet id, credited author, retweets, copies of the tweet itself, posted by.
# Made-up accounts for the test.
LAYOUT = [
    (101, 1, 3, 1, 1),
    (102, 1, 1, 1, 1),
    (201, 2, 5, 0, 2),
    (202, 2, 1, 1, 2),
    (301, 3, 9, 0, 3),
    (401, 4, 1, 1, 4),
    (402, 4, 1, 1, 4),
    (501, 5, 0, 1, 5),
    (502, 5, 7, 0, 5),
    (601, 6, 2, 2, 6),
    (701, 7, 1, 1, 99),
]

EXPECTED = [(2, 202, 1, 6), (1, 101, 3, 4), (4, 401, 1, 2), (6, 601, 2, 2), (7, 701, 1, 1)]


def _tweet(tweet_id, user_id, retweet_of=None):
    obj = {
        "id": tweet_id,
        "text": f"tweet {tweet_id}",
        "user": {"id": user_id, "name": f"user {user_id}", "followers_count": 10},
        "lang": "en",
        "timestamp_ms": str(1_900_000_000_000 + tweet_id),
    }
    if retweet_of:
        obj["retweeted_status"] = {"id": retweet_of[0], "user": {"id": retweet_of[1]}}
    return json.dumps(obj)


def _archive_lines():
    lines, next_id = [], 10_000
    for tweet, author, retweets, copies, poster in LAYOUT:
        lines += [_tweet(tweet, poster)] * copies
        for _ in range(retweets):
            next_id += 1
            lines.append(_tweet(next_id, 1000 + next_id % 7, (tweet, author)))
    return lines


def test_leaderboard(spark):
    lines = lines_frame(spark, _archive_lines())
    board = jobs.most_retweeted(lines, k=10).collect()
    assert [(r.author_id, r.tweet_id, r.tweet_retweets, r.user_retweets) for r in board] == EXPECTED
    assert [r.rank for r in board] == list(range(1, len(EXPECTED) + 1))


def test_full_ranking_and_operator_chain_agree(spark):
    lines = lines_frame(spark, _archive_lines())
    full = jobs.most_retweeted(lines, k=None).collect()
    assert [(r.author_id, r.tweet_id, r.tweet_retweets, r.user_retweets) for r in full] == EXPECTED
    extended = ingest.extended_tweets(lines)
    per_tweet = rt.retweets_per_tweet(extended)
    totals = rt.with_user_totals(per_tweet, rt.retweets_per_user(extended))
    best = rt.best_tweet_per_author(rt.resolve_tweets(totals, extended))
    ranked = rt.rank_authors(best, k=10).collect()
    assert [(r.author_id, r.tweet_id, r.tweet_retweets, r.user_retweets) for r in ranked] == EXPECTED


def test_counts_sum_to_retweets(spark):
    lines = lines_frame(spark, _archive_lines())
    extended = ingest.extended_tweets(lines)
    n = extended.where("is_retweet").count()
    per_user = rt.retweets_per_user(extended).agg({"user_retweets": "sum"}).first()[0]
    per_tweet = rt.retweets_per_tweet(extended).agg({"tweet_retweets": "sum"}).first()[0]
    assert n == per_user == per_tweet


def test_leaderboard_per_group_keeps_presence_global(spark):
    lines = lines_frame(spark, _archive_lines())
    board = rt.leaderboard(ingest.extended_tweets(lines), k=10, by="language").collect()
    assert [(r.language, r.author_id, r.tweet_id) for r in board] == [("en", a, t) for a, t, _, _ in EXPECTED]
