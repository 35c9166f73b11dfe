-- Each page's distance from page 92 and its number of predecessors.
-- uses: shortest_links
SELECT node, distance, count(*) AS n_predecessors FROM shortest_links GROUP BY ALL
UNION ALL
SELECT 92, 0, 0
