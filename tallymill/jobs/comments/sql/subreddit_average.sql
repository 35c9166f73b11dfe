-- Each forum's mean score.
-- uses: parsed_comments
SELECT subreddit, sum(score) / count(*) AS average_score FROM parsed_comments GROUP BY subreddit
