-- uses: article_versions
SELECT src, dst, if(min(stage) = 'after', 'added', 'removed') AS status
FROM (SELECT stage, title AS src, unnest(targets) AS dst FROM article_versions)
GROUP BY src, dst HAVING count(DISTINCT stage) = 1
