-- uses: keyed_links, pages
SELECT *, count(*) OVER (PARTITION BY src) AS out_degree
FROM keyed_links
WHERE src IN (SELECT page_key FROM pages) AND dst IN (SELECT page_key FROM pages)
