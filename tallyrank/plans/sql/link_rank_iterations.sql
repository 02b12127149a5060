-- uses: distinct_links
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY src) AS out_degree FROM distinct_links
), ranks(iteration, page, rank) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank / out_degree)
    FROM ranks JOIN links ON src = page WHERE iteration < 5 GROUP BY iteration, dst
)
SELECT * FROM ranks
