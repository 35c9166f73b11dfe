-- The correlation of a page's incoming links with its English views.
-- uses: valid_link_lines, link_edges, hourly_file_views
SELECT count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT (SELECT count(*) FROM link_edges WHERE dst = page) AS x,
             (SELECT coalesce(sum(views), 0) FROM hourly_file_views
              WHERE language = 'en' AND title = titled.title) AS y
      FROM (SELECT DISTINCT page, title FROM valid_link_lines WHERE title IS NOT NULL) titled)
