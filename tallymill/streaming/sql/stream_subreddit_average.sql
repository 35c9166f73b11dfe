-- Each forum's count and mean score.
-- uses: parsed_comments
SELECT subreddit, count(*) AS n_comments, sum(score) / count(*) AS average_score
FROM parsed_comments
GROUP BY subreddit
