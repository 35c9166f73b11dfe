-- The ten most viewed articles of each day and language.
-- uses: hourly_file_views
SELECT day, language,
       (row_number() OVER (PARTITION BY day, language ORDER BY views DESC, title))::INTEGER AS rank,
       title, views
FROM (SELECT left(hour, 8) AS day, language, title, sum(views)::BIGINT AS views
      FROM hourly_file_views
      WHERE title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
      GROUP BY ALL)
QUALIFY rank <= 10
