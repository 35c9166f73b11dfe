"""Jobs that process subreddit comments in JSON Lines format."""
