-- The records of both layouts per hour and language.
-- uses: hourly_file_views, stamped_views
SELECT hour, language, count(*) AS n_records, count(DISTINCT title) AS n_titles,
       sum(views)::BIGINT AS total_views
FROM (SELECT * FROM hourly_file_views
      UNION ALL
      SELECT left(hour, 11), language, title, views
      FROM stamped_views
      WHERE NOT regexp_full_match(file_name, 'pagecounts-\d{8}-\d{6}(\.gz)?'))
GROUP BY hour, language
