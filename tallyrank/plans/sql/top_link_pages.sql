-- uses: pagerank_links
SELECT (row_number() OVER (ORDER BY round(rank, 6) DESC, page))::INT AS place, page, rank
FROM pagerank_links QUALIFY place <= 100
