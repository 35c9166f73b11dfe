-- Each hour's most viewed English article, the greatest title on a tie.
-- uses: stamped_views
SELECT hour, title, views
FROM stamped_views
WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY views DESC, title DESC) = 1
