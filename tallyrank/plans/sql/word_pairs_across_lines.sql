-- uses: corpus_words
WITH placed AS (
    SELECT file_id, byte_offset, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT DISTINCT * FROM corpus_words)
), pairs AS (
    SELECT word || ' ' || lead(word) OVER file AS pair,
           byte_offset <> lead(byte_offset) OVER file AS across
    FROM placed WINDOW file AS (PARTITION BY file_id ORDER BY byte_offset, word_no)
)
SELECT pair, count(*) AS cnt, count(*) FILTER (across) AS across_cnt
FROM pairs WHERE pair IS NOT NULL GROUP BY pair
