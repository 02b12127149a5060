-- uses: read_articles, extract_links, distinct_links
SELECT (SELECT count(*) FROM read_articles) AS n_articles,
       (SELECT count(*) FROM extract_links) AS n_links,
       count(*) AS n_distinct_links, count(DISTINCT src) AS n_sources
FROM distinct_links
