-- uses: read_articles, extract_links, pages, edges, page_ids
SELECT (SELECT count(*) FROM read_articles) AS n_articles,
       (SELECT count(*) FROM read_articles) AS n_raw_vertices,
       (SELECT count(*) FROM extract_links) AS n_raw_edges,
       (SELECT count(*) FROM pages) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM edges) AS n_triplets,
       (SELECT count(*) FROM page_ids ANTI JOIN pages USING (page_key)) AS n_pruned_vertices
