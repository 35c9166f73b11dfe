-- Each node's score after ten iterations with a damping of 0.85.
-- uses: link_edges, link_degrees
WITH RECURSIVE scores(iteration, node, out_degree, score) AS (
    SELECT 0, node, out_degree, 1 / count(*) OVER () FROM link_degrees
    UNION ALL
    SELECT iteration + 1, node, out_degree,
           (0.15 + 0.85 * sum(CASE WHEN out_degree = 0 THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(inflow, 0)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score / out_degree) AS inflow
               FROM scores JOIN link_edges ON src = node
               GROUP BY dst) ON dst = node
    WHERE iteration < 10)
SELECT node, score FROM scores WHERE iteration = 10
