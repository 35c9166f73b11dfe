-- The ten greatest gains over the previous hour.
-- uses: english_article_views
WITH totals AS (
    SELECT hour, try_strptime(hour, '%Y%m%d-%H') AS starts, title, sum(views)::BIGINT AS views
    FROM english_article_views
    GROUP BY ALL),
gains AS (
    SELECT later.hour, later.title, later.views, coalesce(earlier.views, 0) AS previous_views,
           later.views - coalesce(earlier.views, 0) AS gain
    FROM totals later
    LEFT JOIN totals earlier
           ON earlier.title = later.title AND earlier.starts + INTERVAL 1 HOUR = later.starts
    WHERE later.starts - INTERVAL 1 HOUR IN (SELECT starts FROM totals))
SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY gain DESC, title))::INTEGER AS rank,
       title, views, previous_views, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
