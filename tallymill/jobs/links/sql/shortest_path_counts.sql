-- The number of shortest paths from page 92, found by walking every one of them.
-- uses: shortest_links
WITH RECURSIVE walk(node, distance) AS (
    SELECT 92::BIGINT, 0
    UNION ALL
    SELECT link.node, link.distance
    FROM walk JOIN shortest_links link ON link.source = walk.node
    WHERE link.distance <= 6)
SELECT node, distance, count(*) AS n_paths FROM walk GROUP BY ALL
