-- Each node's links out and in.
-- uses: valid_link_lines, link_edges
SELECT node,
       (SELECT count(*) FROM link_edges WHERE src = node) AS out_degree,
       (SELECT count(*) FROM link_edges WHERE dst = node) AS in_degree,
       node IN (SELECT page FROM valid_link_lines) AS has_line
FROM (SELECT page AS node FROM valid_link_lines UNION SELECT dst FROM link_edges)
