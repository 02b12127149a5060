-- uses: edges, keep_listed
SELECT src, dst, count(*) AS n_links
FROM edges
WHERE src IN (SELECT page_key FROM keep_listed) AND dst IN (SELECT page_key FROM keep_listed)
GROUP BY ALL
