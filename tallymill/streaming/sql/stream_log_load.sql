-- One row per position in a file that holds a request.
-- uses: parsed_requests
SELECT DISTINCT * FROM parsed_requests
