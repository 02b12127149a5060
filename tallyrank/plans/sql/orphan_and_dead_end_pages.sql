-- uses: pages, simple_edges
SELECT *, CASE WHEN n_targets > 0 THEN 'orphan' WHEN n_sources > 0 THEN 'dead_end'
               ELSE 'isolated' END AS status
FROM (SELECT page_key, title,
             (SELECT count(*) FROM simple_edges WHERE dst = page_key) AS n_sources,
             (SELECT count(*) FROM simple_edges WHERE src = page_key) AS n_targets
      FROM pages)
WHERE n_sources = 0 OR n_targets = 0
