-- uses: pair_frequencies
SELECT first_word, second_word, cnt,
       (sum(cnt) OVER (PARTITION BY first_word))::BIGINT AS first_cnt,
       (sum(cnt) OVER (PARTITION BY second_word))::BIGINT AS second_cnt,
       cnt * sum(cnt) OVER () / (first_cnt * second_cnt) AS lift
FROM pair_frequencies QUALIFY cnt >= 5
