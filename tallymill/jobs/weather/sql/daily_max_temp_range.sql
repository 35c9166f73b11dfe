-- The pairings with the widest range of their day.
-- uses: temp_range_views
SELECT date, station, range FROM temp_range_views WHERE range = max_range
