-- Each forum's highest-scoring comments beside its mean.
-- uses: parsed_comments
SELECT DISTINCT subreddit, id, author, score, avg(score) OVER forum AS average_score
FROM parsed_comments
WINDOW forum AS (PARTITION BY subreddit)
QUALIFY score = max(score) OVER forum
