-- uses: line_terms, article_terms, pagerank_graph
WITH wanted AS (
    SELECT array_to_string(terms, ' ') AS search_terms, len(terms) AS n_terms, unnest(terms) AS term
    FROM (SELECT DISTINCT list_sort(list_distinct(terms)) AS terms
          FROM line_terms WHERE vocabulary IN ('glossary', 'phrases'))
), matches AS (
    SELECT search_terms, page_key
    FROM wanted
    JOIN (SELECT DISTINCT page_key, unnest(terms) AS term FROM article_terms) USING (term)
    GROUP BY search_terms, n_terms, page_key HAVING count(*) = n_terms
)
SELECT search_terms, (row_number() OVER (search ORDER BY round(rank, 6) DESC, title))::INT AS place,
       title, rank, count(*) OVER search AS n_matches
FROM matches JOIN pagerank_graph USING (page_key)
WINDOW search AS (PARTITION BY search_terms)
QUALIFY place <= 10
