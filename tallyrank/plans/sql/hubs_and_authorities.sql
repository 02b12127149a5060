-- uses: pages, edges
WITH RECURSIVE links AS MATERIALIZED (
    SELECT src, dst, 1 AS weight FROM edges UNION ALL SELECT page_key, page_key, 0 FROM pages
), scores(iteration, page_key, hub, authority) AS (
    SELECT 0, page_key, 1::DOUBLE, 0::DOUBLE FROM pages
    UNION ALL
    SELECT iteration + 1, src, sum(authority * weight), sum(authority * (1 - weight))
    FROM (SELECT iteration, dst, sum(hub * weight) AS authority
          FROM scores JOIN links ON src = page_key WHERE iteration < 5 GROUP BY ALL)
    JOIN links USING (dst)
    GROUP BY iteration, src
)
SELECT page_key, title, coalesce(hub / nullif(avg(hub) OVER (), 0), 0) AS hub,
       coalesce(authority / nullif(avg(authority) OVER (), 0), 0) AS authority
FROM scores JOIN pages USING (page_key) WHERE iteration = 5
