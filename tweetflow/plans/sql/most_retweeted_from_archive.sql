WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tweet_id
            ORDER BY ingested_at DESC, followers_count DESC, text DESC NULLS LAST, user_id DESC NULLS LAST,
                     user_name DESC NULLS LAST, language DESC NULLS LAST, is_retweet DESC NULLS LAST,
                     retweeted_user_id DESC NULLS LAST, retweeted_tweet_id DESC NULLS LAST, timestamp_ms DESC NULLS LAST
        ) AS rn FROM tweet_archive
    ) WHERE rn = 1
),
archive_rows AS (SELECT *, NULL::VARCHAR AS shard, NULL::BIGINT AS line_no FROM latest),
pairs AS (
    SELECT retweeted_tweet_id AS t, retweeted_user_id AS a, count(*)::BIGINT AS tweet_retweets
    FROM archive_rows WHERE is_retweet GROUP BY ALL
),
totals AS (
    SELECT a, sum(tweet_retweets)::BIGINT AS user_retweets FROM pairs GROUP BY ALL
),
present AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY shard, line_no) AS rn FROM archive_rows
    ) WHERE rn = 1
),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, u.user_retweets,
               row_number() OVER (PARTITION BY p.a ORDER BY p.tweet_retweets DESC, p.t) AS rn
        FROM pairs p JOIN totals u ON p.a = u.a
        WHERE p.t IN (SELECT tweet_id FROM present)
    ) WHERE rn = 1
),
board AS (
    SELECT b.a AS author_id, b.t AS tweet_id, x.text AS text, x.user_id AS user_id, x.user_name AS user_name,
           x.followers_count AS followers_count, x.language AS tweet_language, x.timestamp_ms AS timestamp_ms,
           x.is_retweet AS is_retweet, x.retweeted_user_id AS retweeted_user_id, x.retweeted_tweet_id AS retweeted_tweet_id,
           b.tweet_retweets, b.user_retweets
    FROM best b JOIN present x ON x.tweet_id = b.t
)
SELECT row_number() OVER (ORDER BY user_retweets DESC, author_id)::INTEGER AS rank, author_id, tweet_id, tweet_retweets, user_retweets
FROM board ORDER BY user_retweets DESC, author_id LIMIT 10
