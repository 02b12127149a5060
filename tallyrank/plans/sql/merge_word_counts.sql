-- uses: corpus_words
SELECT word, count(*) AS cnt, min(monday) AS first_week, max(monday) AS last_week
FROM (SELECT unnest(words) AS word, date_trunc('week', arrived_at)::DATE AS monday
      FROM corpus_words)
GROUP BY word
