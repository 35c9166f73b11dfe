-- The hundred most frequent words.
-- uses: word_count
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM word_count
QUALIFY rank <= 100
