-- uses: word_count
SELECT word, cnt FROM word_count
