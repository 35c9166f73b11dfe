-- Every word of the documents with its number of occurrences.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[[:space:][:punct:]]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
