-- uses: corpus_words
WITH counts AS (
    SELECT written_on, word, count(*) AS cnt
    FROM (SELECT written_at::DATE AS written_on, unnest(words) AS word FROM corpus_words)
    WHERE written_on IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT day.*, coalesce(eve.cnt, 0) AS previous_cnt, day.cnt / (previous_cnt + 1) AS growth
    FROM counts AS day
    LEFT JOIN counts AS eve ON eve.word = day.word AND eve.written_on = day.written_on - 1
    WHERE day.cnt >= 5
)
SELECT written_on,
       (row_number() OVER (PARTITION BY written_on ORDER BY growth DESC, word))::INT AS place,
       word, cnt, previous_cnt, growth
FROM grown QUALIFY place <= 20
