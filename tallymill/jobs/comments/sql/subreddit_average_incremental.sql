-- Each forum's count, total and mean over all files.
-- uses: parsed_comments
SELECT subreddit, count(*) AS n_comments, sum(score)::BIGINT AS total_score,
       sum(score) / count(*) AS average_score
FROM parsed_comments
GROUP BY subreddit
