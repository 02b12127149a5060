-- uses: top_link_pages, top_graph_pages
SELECT title, link_place, graph_place, link_rank, graph_rank
FROM (SELECT page AS title, place AS link_place FROM top_link_pages)
FULL JOIN (SELECT title, place AS graph_place FROM top_graph_pages) USING (title)
LEFT JOIN (SELECT page AS title, rank AS link_rank FROM pagerank_links) USING (title)
LEFT JOIN (SELECT title, rank AS graph_rank FROM pagerank_graph) USING (title)
