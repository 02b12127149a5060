-- uses: pages, neighbours
WITH RECURSIVE labels(iteration, page_key, community) AS (
    SELECT 0, page_key, page_key FROM pages
    UNION ALL
    SELECT iteration + 1, dst, first(community ORDER BY n_votes DESC, community)
    FROM (SELECT iteration, dst, community, count(*) AS n_votes
          FROM labels
          JOIN (FROM neighbours UNION ALL SELECT page_key, page_key FROM pages) ON src = page_key
          WHERE iteration < 5 GROUP BY ALL)
    GROUP BY iteration, dst
)
SELECT page_key, community, count(*) OVER (PARTITION BY community) AS n_pages
FROM labels WHERE iteration = 5
