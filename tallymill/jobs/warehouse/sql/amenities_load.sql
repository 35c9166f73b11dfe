-- The records that have an id and a kind.
-- uses: amenity_records
SELECT amenid,
       CASE WHEN json_type(line, 'lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (line ->> 'lat')::DOUBLE END AS lat,
       CASE WHEN json_type(line, 'lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (line ->> 'lon')::DOUBLE END AS lon,
       try_strptime(line ->> 'ts', '%Y-%m-%d %H:%M:%S') AS ts,
       amenity, amname,
       coalesce(list_count(json_extract_string(tags, '$.*')), 0)::INTEGER AS n_tags,
       tags ->> 'cuisine' AS cuisine
FROM amenity_records
WHERE amenid IS NOT NULL AND amenity IS NOT NULL
