-- The colour names numbered by frequency.
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INTEGER AS label, count(*) AS n
FROM colour_votes
GROUP BY word
