-- Every log line with its fields, which are empty unless it has the form of a request.
SELECT file_name, line_no, line, m.host AS host,
       try_strptime(m.moment, '%d/%b/%Y:%H:%M:%S') AS datetime, m.path AS path,
       m.size AS size, TRY_CAST(CASE WHEN NOT ends_with(m.size, '-') THEN m.size END AS BIGINT) AS bytes
FROM (SELECT *, regexp_extract(
                    line,
                    '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+|\d*-)$',
                    ['host', 'moment', 'path', 'size']) AS m
      FROM log_lines)
