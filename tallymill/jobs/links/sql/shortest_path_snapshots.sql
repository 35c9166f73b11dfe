-- What a search from page 92 towards page 19 knows after each iteration.
-- uses: shortest_links
SELECT unnest(generate_series(
           greatest(distance - 1, 0),
           (SELECT least(min(distance) - 1, 5) FROM shortest_links WHERE node = 19)))::INTEGER AS iteration,
       node, source, distance
FROM (SELECT * FROM shortest_links UNION ALL SELECT 92, 0, 0)
