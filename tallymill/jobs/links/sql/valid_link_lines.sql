-- The page, title and targets of each valid line.
SELECT ids[1] AS page, title, ids[2:] AS targets
FROM (SELECT title, [TRY_CAST(id AS BIGINT) FOR id IN regexp_extract_all(line, '\d+')] AS ids
      FROM link_lines
      WHERE regexp_full_match(line, '\d+:([[:space:]]+\d+)*[[:space:]]*'))
WHERE list_count(ids) = len(ids)
