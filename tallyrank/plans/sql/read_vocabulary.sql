-- uses: line_tokens
SELECT vocabulary, word, count(*) AS n_mentions
FROM (SELECT vocabulary, unnest(tokens) AS word FROM line_tokens WHERE vocabulary IS NOT NULL)
GROUP BY ALL
