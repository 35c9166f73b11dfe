-- What a store holds per host once it has received every request.
-- uses: parsed_requests
SELECT host, count(*) AS n_records, sum(bytes)::BIGINT AS total_bytes FROM parsed_requests GROUP BY host
