-- One row per host and position in a file.
-- uses: parsed_requests
SELECT DISTINCT host, file_name || ':' || line_no AS id, datetime, path, bytes FROM parsed_requests
