-- uses: corpus_tokens, read_vocabulary
SELECT word, count(*) AS cnt
FROM corpus_tokens JOIN read_vocabulary USING (word)
WHERE vocabulary = 'watchlist'
GROUP BY word
