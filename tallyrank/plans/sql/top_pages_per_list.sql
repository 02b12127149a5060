-- uses: pagerank_graph
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY overall_place))::INT AS place,
       title, rank, overall_place
FROM (SELECT *, row_number() OVER (ORDER BY round(rank, 6) DESC, title) AS overall_place
      FROM pagerank_graph)
JOIN (SELECT DISTINCT * FROM title_lists) USING (title)
QUALIFY place <= 100
