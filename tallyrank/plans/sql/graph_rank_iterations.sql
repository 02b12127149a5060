-- uses: pages, edges
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT src, dst, 1 / out_degree AS share FROM edges
    UNION ALL
    SELECT page_key, page_key, 0 FROM pages
), ranks(iteration, page_key, rank) AS (
    SELECT 0, page_key, 1::DOUBLE FROM pages
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares ON src = page_key WHERE iteration < 10 GROUP BY iteration, dst
)
SELECT iteration, page_key, title, rank / avg(rank) OVER (PARTITION BY iteration) AS rank
FROM ranks JOIN pages USING (page_key)
