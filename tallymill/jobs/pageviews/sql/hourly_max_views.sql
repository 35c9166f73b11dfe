-- Each hour's highest view count of an English article.
-- uses: hourly_top_page
SELECT hour, views AS max_views FROM hourly_top_page
