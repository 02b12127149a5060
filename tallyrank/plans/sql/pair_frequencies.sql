-- uses: corpus_pairs
SELECT first_word, second_word, count(*) AS cnt FROM corpus_pairs GROUP BY ALL
