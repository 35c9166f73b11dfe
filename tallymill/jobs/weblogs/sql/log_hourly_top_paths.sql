-- The most requested paths of each hour.
-- uses: parsed_requests
SELECT *
FROM (SELECT date_trunc('hour', datetime) AS hour, path, count(*) AS n_requests,
             sum(bytes)::BIGINT AS total_bytes
      FROM parsed_requests
      WHERE datetime IS NOT NULL
      GROUP BY ALL)
QUALIFY n_requests = max(n_requests) OVER (PARTITION BY hour)
