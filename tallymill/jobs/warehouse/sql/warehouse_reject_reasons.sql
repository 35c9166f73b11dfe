-- The rejected rows of each input by the first reason that applies.
-- uses: text_limits, declared_texts
WITH reasons AS (
    SELECT table_name,
           CASE WHEN table_name = 'amenities' AND texts[1] IS NULL THEN 'missing_amenid'
                WHEN table_name = 'amenities' AND texts[2] IS NULL THEN 'missing_amenity'
                ELSE 'too_long_' || names[list_position([length(text) > limits[i] FOR text, i IN texts], true)]
           END AS reason
    FROM declared_texts JOIN text_limits USING (table_name))
SELECT *
FROM (SELECT table_name, reason, count(*) AS n_rows FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'amenities', 'malformed', (SELECT count(*) FROM amenity_lines) - count(*) FROM reasons WHERE table_name = 'amenities')
WHERE n_rows > 0
