-- uses: pair_frequencies
SELECT first_word AS word,
       (row_number() OVER (PARTITION BY first_word ORDER BY cnt DESC, second_word))::INT AS place,
       second_word AS next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY first_word) AS probability
FROM pair_frequencies QUALIFY place <= 3
