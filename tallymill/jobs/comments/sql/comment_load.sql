-- The distinct comments.
-- uses: parsed_comments
SELECT DISTINCT id, subreddit, author, score,
       CASE WHEN created_utc BETWEEN 0 AND 253402300799
            THEN make_timestamp(created_utc * 1000000) END AS created,
       body
FROM parsed_comments
