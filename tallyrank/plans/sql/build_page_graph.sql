-- uses: pages, edges
SELECT *, (SELECT count(*) FROM edges WHERE src = page_key) AS out_edges,
       (SELECT count(*) FROM edges WHERE dst = page_key) AS in_edges
FROM pages
