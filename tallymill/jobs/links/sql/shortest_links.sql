-- Every link that lies on a shortest path from page 92, with the distance of its target.
-- uses: link_edges
WITH RECURSIVE reached(node, distance) USING KEY (node) AS (
    SELECT 92::BIGINT, 0
    UNION ALL
    SELECT DISTINCT dst, distance + 1
    FROM reached JOIN link_edges ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.reached))
SELECT dst AS node, src AS source, farther.distance
FROM link_edges
JOIN reached nearer ON nearer.node = src
JOIN reached farther ON farther.node = dst
WHERE farther.distance - nearer.distance = 1
