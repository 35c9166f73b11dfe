-- A shortest path from any page with the label of page 92 to any page with the label of page 19.
-- uses: valid_link_lines, link_edges
WITH RECURSIVE labels AS (SELECT page AS node, min(title) AS title FROM valid_link_lines GROUP BY 1),
bearers AS (SELECT DISTINCT node AS named_like, page FROM valid_link_lines JOIN labels USING (title) WHERE node IN (92, 19)),
walks(node, distance) AS (
    SELECT page, 0 FROM bearers WHERE named_like = 92
    UNION
    SELECT dst, distance + 1 FROM walks JOIN link_edges ON src = node WHERE distance < 6),
nearest AS (SELECT node, min(distance) AS distance FROM walks GROUP BY 1),
predecessors AS (SELECT dst AS node, distance + 1 AS step, min(src) AS source FROM nearest JOIN link_edges ON src = node GROUP BY ALL),
back(step, node) AS (
    (SELECT distance, node FROM nearest JOIN bearers ON page = node WHERE named_like = 19 ORDER BY ALL LIMIT 1)
    UNION ALL
    SELECT step - 1, source FROM back JOIN predecessors USING (node, step))
SELECT step, node, title FROM back LEFT JOIN labels USING (node)
