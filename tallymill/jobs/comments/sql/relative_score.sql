-- Each comment's score over its forum's mean, where that mean is positive.
-- uses: parsed_comments, subreddit_average
SELECT score / average_score AS relative_score, author
FROM parsed_comments JOIN subreddit_average USING (subreddit)
WHERE average_score > 0
