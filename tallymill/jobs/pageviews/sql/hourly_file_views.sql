-- The records of the files that are named after their hour.
SELECT substr(file_name, 12, 11) AS hour, f[1] AS language, f[2] AS title,
       TRY_CAST(f[3] AS BIGINT) AS views
FROM (SELECT file_name, string_split(line, ' ') AS f FROM pagecount_lines)
WHERE regexp_full_match(file_name, 'pagecounts-\d{8}-\d{6}(\.gz)?')
  AND f[2] <> '' AND regexp_full_match(f[3], '\d+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
