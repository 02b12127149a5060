-- uses: pages, edges, resolve_redirects
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT * FROM pages ANTI JOIN resolve_redirects USING (page_key)
), shares AS MATERIALIZED (
    SELECT src, coalesce(final_key, dst) AS dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM edges LEFT JOIN resolve_redirects ON page_key = dst
    WHERE src IN (SELECT page_key FROM kept) AND coalesce(status, 'resolved') = 'resolved'
    UNION ALL
    SELECT page_key, page_key, 0 FROM kept
), ranks(iteration, page_key, rank) AS (
    SELECT 0, page_key, 1::DOUBLE FROM kept
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares ON src = page_key WHERE iteration < 5 GROUP BY iteration, dst
)
SELECT page_key, title, rank / avg(rank) OVER () AS rank
FROM ranks JOIN kept USING (page_key) WHERE iteration = 5
