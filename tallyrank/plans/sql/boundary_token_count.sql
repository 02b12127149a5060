-- uses: corpus_tokens
SELECT word, regexp_full_match(word, '[\p{L}\p{Nd}_]+') AS is_word, count(*) AS cnt
FROM corpus_tokens GROUP BY word
