-- uses: corpus_words
SELECT pair, count(*) AS cnt
FROM (SELECT unnest(words[:-2]) || ' ' || unnest(words[2:]) AS pair
      FROM (SELECT DISTINCT * FROM corpus_words))
GROUP BY pair
