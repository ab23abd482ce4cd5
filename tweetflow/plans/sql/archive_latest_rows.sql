WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tweet_id
            ORDER BY ingested_at DESC, followers_count DESC, text DESC NULLS LAST, user_id DESC NULLS LAST,
                     user_name DESC NULLS LAST, language DESC NULLS LAST, is_retweet DESC NULLS LAST,
                     retweeted_user_id DESC NULLS LAST, retweeted_tweet_id DESC NULLS LAST, timestamp_ms DESC NULLS LAST
        ) AS rn FROM tweet_archive
    ) WHERE rn = 1
)
SELECT tweet_id, text, user_id, user_name, followers_count, language, is_retweet, retweeted_user_id, retweeted_tweet_id, timestamp_ms, ingested_at FROM latest
