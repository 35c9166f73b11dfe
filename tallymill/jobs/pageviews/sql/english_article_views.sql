-- The records of English articles in the hourly files.
-- uses: hourly_file_views
SELECT hour, title, views
FROM hourly_file_views
WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
