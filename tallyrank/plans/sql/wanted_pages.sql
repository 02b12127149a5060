-- uses: keyed_links, pages
SELECT dst AS page_key, count(*) AS n_links, count(DISTINCT src) AS n_sources,
       first(spelling ORDER BY n_spelled DESC, spelling) AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS n_spelled FROM keyed_links WHERE src <> '')
WHERE dst <> '' AND dst NOT IN (SELECT page_key FROM pages)
GROUP BY dst
