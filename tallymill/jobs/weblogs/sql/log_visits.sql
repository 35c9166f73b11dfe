-- Each host's requests, cut after every pause of more than half an hour.
-- uses: parsed_requests
WITH paused AS (
    SELECT *, epoch(datetime) - epoch(lag(datetime) OVER (PARTITION BY host ORDER BY datetime)) > 1800 AS opens
    FROM parsed_requests WHERE datetime IS NOT NULL)
SELECT host, min(datetime) AS started, max(datetime) AS ended, count(*) AS n_requests,
       sum(bytes)::BIGINT AS total_bytes, first(path ORDER BY datetime, path) AS entry_path
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY datetime) AS visit FROM paused)
GROUP BY host, visit
