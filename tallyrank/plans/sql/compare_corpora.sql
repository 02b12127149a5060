-- uses: line_terms, article_terms
WITH counts AS (
    SELECT term, count(*) FILTER (in_corpus) AS corpus_cnt,
           count(*) FILTER (NOT in_corpus) AS article_cnt
    FROM (SELECT unnest(terms) AS term, true AS in_corpus FROM line_terms WHERE vocabulary IS NULL
          UNION ALL
          SELECT unnest(terms), false FROM article_terms)
    GROUP BY term
)
SELECT *, ((corpus_cnt + 0.5) / nullif(sum(corpus_cnt) OVER (), 0))
          / ((article_cnt + 0.5) / nullif(sum(article_cnt) OVER (), 0)) AS ratio
FROM counts QUALIFY corpus_cnt + article_cnt >= 10
