-- uses: keyed_articles
SELECT page_key, min(title) AS title, count(*) AS n_articles
FROM keyed_articles WHERE title <> '' GROUP BY page_key
