-- The lines that are requests.
-- uses: matched_log_lines
SELECT file_name, line_no, host, datetime, path, bytes FROM matched_log_lines WHERE bytes IS NOT NULL
