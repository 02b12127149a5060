-- uses: corpus_words
SELECT word, count(*) AS cnt FROM (SELECT unnest(words) AS word FROM corpus_words) GROUP BY word
