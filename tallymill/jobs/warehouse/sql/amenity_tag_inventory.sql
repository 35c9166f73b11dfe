-- How often each tag occurs, is filled, and with how many values.
-- uses: amenity_records
SELECT tag, count(*) AS n_records, count(value) AS n_filled, count(DISTINCT value) AS n_values
FROM (SELECT unnest(json_keys(tags)) AS tag, unnest(json_extract_string(tags, '$.*')) AS value
      FROM amenity_records)
GROUP BY tag
