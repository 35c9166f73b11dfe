-- Each page's distance to the five most linked pages, up to six links.
-- uses: link_edges
WITH RECURSIVE walk(hub, node, distance) AS (
    (SELECT dst, dst, 0 FROM link_edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 5)
    UNION
    SELECT hub, src, distance + 1 FROM walk JOIN link_edges ON dst = node WHERE distance < 6)
SELECT hub, node, min(distance) AS distance FROM walk GROUP BY ALL
