-- What became of each file's lines.
-- uses: matched_log_lines
SELECT file_name, n_lines, n_requests, n_blank, n_no_bytes,
       n_lines - n_requests - n_blank - n_no_bytes AS n_other, n_bad_time
FROM (SELECT file_name, count(*) AS n_lines, count(bytes) AS n_requests,
             count(*) FILTER (regexp_full_match(line, '[[:space:]]*')) AS n_blank,
             count(TRY_CAST(replace(size, '-', '0') AS BIGINT)) FILTER (bytes IS NULL) AS n_no_bytes,
             count(bytes) FILTER (datetime IS NULL) AS n_bad_time
      FROM matched_log_lines
      GROUP BY file_name)
