-- Each forum's ten most used words.
-- uses: parsed_comments
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, word))::INTEGER AS rank,
       word, count(*) AS n
FROM (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[[:space:][:punct:]]+')) AS word
      FROM parsed_comments)
WHERE word <> ''
GROUP BY subreddit, word
QUALIFY rank <= 10
