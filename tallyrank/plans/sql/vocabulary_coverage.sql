-- uses: corpus_tokens, read_vocabulary
SELECT vocabulary, word, count(file_id) AS cnt, count(DISTINCT file_id) AS n_files
FROM read_vocabulary LEFT JOIN corpus_tokens USING (word)
GROUP BY ALL
