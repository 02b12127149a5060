-- uses: pagerank_graph
SELECT * FROM pagerank_graph
WHERE title IN (SELECT title FROM title_lists WHERE list_name = 'universities')
