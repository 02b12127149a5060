-- uses: corpus_words
WITH placed AS (
    SELECT line_no, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT row_number() OVER () AS line_no, words FROM corpus_words)
), grams AS (
    SELECT word || ' ' || lead(word, 1) OVER line || ' ' || lead(word, 2) OVER line AS three,
           three || ' ' || lead(word, 3) OVER line AS four,
           four || ' ' || lead(word, 4) OVER line AS five
    FROM placed WINDOW line AS (PARTITION BY line_no ORDER BY word_no)
)
SELECT gram, n_words, count(*) AS cnt
FROM (SELECT unnest([three, four, five]) AS gram, unnest([3, 4, 5]) AS n_words FROM grams)
WHERE gram IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
