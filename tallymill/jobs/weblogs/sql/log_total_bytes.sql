-- The number of requests and the bytes served.
-- uses: parsed_requests
SELECT count(*) AS n_requests, coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM parsed_requests
