-- The lines that hold one JSON object.
SELECT line, line ->> 'amenid' AS amenid, line ->> 'amenity' AS amenity, line ->> 'amname' AS amname,
       CASE WHEN json_type(line, 'tags') = 'OBJECT' THEN json_extract(line, 'tags') END AS tags
FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM amenity_lines)
WHERE json_type(line) = 'OBJECT'
