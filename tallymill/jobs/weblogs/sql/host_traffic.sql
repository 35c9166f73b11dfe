-- Each host's requests, bytes, paths and time of activity.
-- uses: parsed_requests
SELECT host, count(*) AS n_requests, sum(bytes)::BIGINT AS total_bytes,
       count(DISTINCT path) AS n_paths, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM parsed_requests
GROUP BY host
