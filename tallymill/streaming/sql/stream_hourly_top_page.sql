-- Each hour's most viewed English article, the greatest title on a tie.
-- uses: english_article_views
SELECT *
FROM english_article_views
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY views DESC, title DESC) = 1
