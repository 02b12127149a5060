-- uses: corpus_tokens, read_vocabulary
SELECT written_at::DATE AS written_on, word, count(*) AS cnt,
       count(*) FILTER (arrived_at > written_at + INTERVAL 24 HOURS) AS late_cnt
FROM corpus_tokens JOIN read_vocabulary USING (word)
WHERE vocabulary = 'watchlist' AND written_at IS NOT NULL
GROUP BY ALL
