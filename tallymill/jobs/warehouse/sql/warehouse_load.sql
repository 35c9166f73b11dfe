-- How many rows of each input fit their declaration.
-- uses: text_limits, declared_texts
SELECT *, rows_read - rows_loaded AS rows_rejected
FROM (SELECT table_name, rows_read,
             (SELECT count(*) FROM declared_texts JOIN text_limits USING (table_name)
              WHERE table_name = input.table_name
                AND NOT list_contains([length(text) > limits[i] FOR text, i IN texts], true)
                AND (table_name <> 'amenities' OR list_count(texts[1:2]) = 2)) AS rows_loaded
      FROM (SELECT 'amenities' AS table_name, count(*) AS rows_read FROM amenity_lines
            UNION ALL SELECT 'customers', count(*) FROM customers
            UNION ALL SELECT 'paymentmethods', count(*) FROM paymentmethods
            UNION ALL SELECT 'purchases', count(*) FROM purchases) input)
