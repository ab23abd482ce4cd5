WITH -- Every raw line typed by the tweet rules: integers bare or quoted digits within
-- 64 bits, strings only from JSON strings, fields only from complete JSON objects.
raw AS (
    SELECT shard, line_no, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM tweet_lines
),
obj AS (
    SELECT *, CASE WHEN is_object THEN value END AS j FROM raw
),
typed AS (
    SELECT shard, line_no, value, is_object,
        CASE json_type(j, '$.id') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END END AS tweet_id,
        CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
        CASE json_type(j, '$.user.id') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.user.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END END AS user_id,
        CASE WHEN json_type(j, '$.user.name') = 'VARCHAR' THEN json_extract_string(j, '$.user.name') END AS user_name,
        CASE json_type(j, '$.user.followers_count') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.user.followers_count'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) END END AS followers_count,
        CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS language,
        CASE json_type(j, '$.timestamp_ms') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) END END AS timestamp_ms,
        coalesce(list_contains(json_keys(j), 'retweeted_status'), false) AS has_retweet_key,
        CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT' THEN CASE json_type(j, '$.retweeted_status.id') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.id') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.id') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.retweeted_status.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.id') AS BIGINT) END END END AS retweeted_tweet_id,
        CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT' THEN CASE json_type(j, '$.retweeted_status.user.id') WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.user.id') AS BIGINT) WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.user.id') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.retweeted_status.user.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.retweeted_status.user.id') AS BIGINT) END END END AS retweeted_user_id
    FROM obj
),
flags AS (
    SELECT *,
        (NOT has_retweet_key OR (retweeted_tweet_id IS NOT NULL AND retweeted_user_id IS NOT NULL)) AS retweet_ok,
        (is_object AND tweet_id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL
         AND user_name IS NOT NULL AND language IS NOT NULL AND timestamp_ms IS NOT NULL) AS valid_basic
    FROM typed
),
parsed AS (
    SELECT *, (valid_basic AND followers_count IS NOT NULL AND retweet_ok) AS valid_extended FROM flags
),
basic AS (
    SELECT shard, line_no, value, tweet_id, text, user_id, user_name, language, timestamp_ms
    FROM parsed WHERE valid_basic
),
extended AS (
    SELECT shard, line_no, value, tweet_id, text, user_id, user_name, followers_count, language,
           has_retweet_key AS is_retweet,
           CASE WHEN has_retweet_key THEN retweeted_user_id END AS retweeted_user_id,
           CASE WHEN has_retweet_key THEN retweeted_tweet_id END AS retweeted_tweet_id,
           timestamp_ms
    FROM parsed WHERE valid_extended
),
pairs AS (
    SELECT retweeted_tweet_id AS t, retweeted_user_id AS a, count(*)::BIGINT AS tweet_retweets
    FROM extended WHERE is_retweet GROUP BY ALL
),
totals AS (
    SELECT a, sum(tweet_retweets)::BIGINT AS user_retweets FROM pairs GROUP BY ALL
),
present AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY shard, line_no) AS rn FROM extended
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
),
top AS (
    SELECT row_number() OVER (ORDER BY user_retweets DESC, author_id)::INTEGER AS rank, * FROM board
    ORDER BY user_retweets DESC, author_id LIMIT 10
)
SELECT rank, '(' || '{"tweetId":' || tweet_id || ',"text":' || '"' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, '\', '\\'), '"', '\"'), chr(0), '\u0000'), chr(1), '\u0001'), chr(2), '\u0002'), chr(3), '\u0003'), chr(4), '\u0004'), chr(5), '\u0005'), chr(6), '\u0006'), chr(7), '\u0007'), chr(8), '\b'), chr(9), '\t'), chr(10), '\n'), chr(11), '\u000b'), chr(12), '\f'), chr(13), '\r'), chr(14), '\u000e'), chr(15), '\u000f'), chr(16), '\u0010'), chr(17), '\u0011'), chr(18), '\u0012'), chr(19), '\u0013'), chr(20), '\u0014'), chr(21), '\u0015'), chr(22), '\u0016'), chr(23), '\u0017'), chr(24), '\u0018'), chr(25), '\u0019'), chr(26), '\u001a'), chr(27), '\u001b'), chr(28), '\u001c'), chr(29), '\u001d'), chr(30), '\u001e'), chr(31), '\u001f'), chr(39), '\u0027'), chr(60), '\u003c'), chr(62), '\u003e'), chr(38), '\u0026'), chr(61), '\u003d'), chr(8232), '\u2028'), chr(8233), '\u2029') || '"' || ',"userId":' || user_id || ',"userName":' || '"' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(user_name, '\', '\\'), '"', '\"'), chr(0), '\u0000'), chr(1), '\u0001'), chr(2), '\u0002'), chr(3), '\u0003'), chr(4), '\u0004'), chr(5), '\u0005'), chr(6), '\u0006'), chr(7), '\u0007'), chr(8), '\b'), chr(9), '\t'), chr(10), '\n'), chr(11), '\u000b'), chr(12), '\f'), chr(13), '\r'), chr(14), '\u000e'), chr(15), '\u000f'), chr(16), '\u0010'), chr(17), '\u0011'), chr(18), '\u0012'), chr(19), '\u0013'), chr(20), '\u0014'), chr(21), '\u0015'), chr(22), '\u0016'), chr(23), '\u0017'), chr(24), '\u0018'), chr(25), '\u0019'), chr(26), '\u001a'), chr(27), '\u001b'), chr(28), '\u001c'), chr(29), '\u001d'), chr(30), '\u001e'), chr(31), '\u001f'), chr(39), '\u0027'), chr(60), '\u003c'), chr(62), '\u003e'), chr(38), '\u0026'), chr(61), '\u003d'), chr(8232), '\u2028'), chr(8233), '\u2029') || '"' || ',"followersCount":' || followers_count || ',"language":' || '"' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(tweet_language, '\', '\\'), '"', '\"'), chr(0), '\u0000'), chr(1), '\u0001'), chr(2), '\u0002'), chr(3), '\u0003'), chr(4), '\u0004'), chr(5), '\u0005'), chr(6), '\u0006'), chr(7), '\u0007'), chr(8), '\b'), chr(9), '\t'), chr(10), '\n'), chr(11), '\u000b'), chr(12), '\f'), chr(13), '\r'), chr(14), '\u000e'), chr(15), '\u000f'), chr(16), '\u0010'), chr(17), '\u0011'), chr(18), '\u0012'), chr(19), '\u0013'), chr(20), '\u0014'), chr(21), '\u0015'), chr(22), '\u0016'), chr(23), '\u0017'), chr(24), '\u0018'), chr(25), '\u0019'), chr(26), '\u001a'), chr(27), '\u001b'), chr(28), '\u001c'), chr(29), '\u001d'), chr(30), '\u001e'), chr(31), '\u001f'), chr(39), '\u0027'), chr(60), '\u003c'), chr(62), '\u003e'), chr(38), '\u0026'), chr(61), '\u003d'), chr(8232), '\u2028'), chr(8233), '\u2029') || '"' || ',"isRetweeted":' || CASE WHEN is_retweet THEN 'true' ELSE 'false' END || coalesce(',"retweetedUserId":' || retweeted_user_id, '') || coalesce(',"retweetedTweetId":' || retweeted_tweet_id, '') || ',"timestampMs":' || timestamp_ms || '}' || ', Tweet retweets: ' || tweet_retweets || ', User retweets: ' || user_retweets || ')' AS line
FROM top
