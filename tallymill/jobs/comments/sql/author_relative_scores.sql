-- Each named author's relative scores.
-- uses: parsed_comments, subreddit_average
SELECT author, count(*) AS n_comments, count(DISTINCT subreddit) AS n_subreddits,
       avg(score / average_score) AS mean_relative, max(score / average_score) AS best_relative
FROM parsed_comments JOIN subreddit_average USING (subreddit)
WHERE average_score > 0 AND author <> '[deleted]'
GROUP BY author
