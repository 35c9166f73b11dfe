-- Nulls and overlong values per text column.
-- uses: text_limits, declared_texts
SELECT table_name, column_name, count(texts) AS n_rows, count(texts) - count(text) AS n_null,
       count(*) FILTER (length(text) > most) AS n_too_long
FROM (SELECT table_name, texts, unnest(names) AS column_name, unnest(texts) AS text, unnest(limits) AS most
      FROM text_limits LEFT JOIN declared_texts USING (table_name))
GROUP BY ALL
