-- uses: pagerank_graph
SELECT (row_number() OVER (ORDER BY round(rank, 6) DESC, title))::INT AS place, title, rank
FROM pagerank_graph QUALIFY place <= 100
