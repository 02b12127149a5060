-- uses: article_versions
SELECT page_key, count(*) AS n_links, count(DISTINCT article_id) AS n_articles
FROM (SELECT article_id, replace(unicode_lower(target), ' ', '') AS page_key
      FROM article_versions, unnest(targets) AS linked(target) WHERE stage = 'after')
WHERE page_key <> '' GROUP BY page_key
