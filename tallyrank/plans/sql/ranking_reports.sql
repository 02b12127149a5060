-- uses: top_link_pages, top_graph_pages, top_listed_pages
SELECT 'graph' AS report, * FROM top_graph_pages
UNION ALL
SELECT 'links', * FROM top_link_pages
UNION ALL
SELECT 'listed', * FROM top_listed_pages
