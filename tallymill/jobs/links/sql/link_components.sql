-- Each node's island, found by passing the smallest id along the links until nothing changes.
-- uses: link_edges, link_degrees
WITH RECURSIVE both_ways AS (SELECT src, dst FROM link_edges UNION SELECT dst, src FROM link_edges),
smallest(node, component) USING KEY (node) AS (
    SELECT node, node FROM link_degrees
    UNION ALL
    SELECT dst, min(changed.component)
    FROM smallest changed
    JOIN both_ways ON src = changed.node
    JOIN recurring.smallest known ON known.node = dst
    WHERE changed.component < known.component
    GROUP BY dst)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes FROM smallest
