-- uses: edges, build_page_graph
SELECT spelling, page_key, title, count(*) AS n_links, count(*) / min(in_edges) AS link_share
FROM edges JOIN build_page_graph ON page_key = dst
WHERE spelling <> title
GROUP BY ALL
