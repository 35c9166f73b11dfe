-- The comments of forums with an e in their name, by the sign of their score.
-- uses: parsed_comments
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS sign
FROM parsed_comments
WHERE contains(subreddit, 'e')
