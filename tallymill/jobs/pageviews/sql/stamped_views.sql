-- The records of the lines that carry their own time.
SELECT file_name, f[1] AS hour, f[2] AS language, f[3] AS title, TRY_CAST(f[4] AS BIGINT) AS views
FROM (SELECT file_name, string_split(line, ' ') AS f FROM pagecount_lines)
WHERE len(f) = 5 AND regexp_full_match(f[1], '\d{8}-\d{6}')
  AND f[3] <> '' AND regexp_full_match(f[4], '\d+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
