-- The correlation of a host's requests with its bytes.
-- uses: parsed_requests
SELECT n, r, r * r AS r2
FROM (SELECT count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
      FROM (SELECT count(*) AS x, sum(bytes) AS y FROM parsed_requests GROUP BY host))
