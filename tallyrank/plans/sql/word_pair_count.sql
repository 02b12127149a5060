-- uses: corpus_pairs
SELECT first_word || ' ' || second_word AS pair, count(*) AS cnt FROM corpus_pairs GROUP BY pair
