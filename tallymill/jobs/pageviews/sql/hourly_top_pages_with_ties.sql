-- All most viewed English articles of each hour.
-- uses: english_article_views
SELECT * FROM english_article_views QUALIFY views = max(views) OVER (PARTITION BY hour)
