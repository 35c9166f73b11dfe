-- The path from page 92 to page 19 that takes the smallest predecessor at every step back.
-- uses: shortest_links
WITH RECURSIVE chosen AS (SELECT node, distance, min(source) AS source FROM shortest_links GROUP BY ALL),
walk(step, node) AS (
    SELECT distance, node FROM chosen WHERE node = 19 AND distance <= 6
    UNION ALL
    SELECT step - 1, source FROM walk JOIN chosen USING (node))
SELECT * FROM walk
