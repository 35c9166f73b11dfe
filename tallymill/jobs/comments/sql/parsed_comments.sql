-- The lines that are comments.
SELECT object ->> 'id' AS id,
       object ->> 'subreddit' AS subreddit,
       object ->> 'author' AS author,
       TRY_CAST(object ->> 'score' AS BIGINT) AS score,
       CASE WHEN json_type(object, 'created_utc') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(object ->> 'created_utc' AS BIGINT) END AS created_utc,
       object ->> 'body' AS body
FROM (SELECT CASE WHEN json_valid(line) THEN line END AS object FROM comment_lines)
WHERE json_type(object, 'subreddit') = 'VARCHAR'
  AND json_type(object, 'score') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(object ->> 'score' AS BIGINT) IS NOT NULL
