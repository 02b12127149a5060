-- uses: pair_frequencies
SELECT first_word, second_word, cnt,
       0.75::DOUBLE * count(*) OVER context / sum(cnt) OVER context AS backoff,
       count(*) OVER (PARTITION BY second_word) / count(*) OVER () AS continuation,
       (cnt - 0.75::DOUBLE) / sum(cnt) OVER context + backoff * continuation AS probability
FROM pair_frequencies WINDOW context AS (PARTITION BY first_word)
