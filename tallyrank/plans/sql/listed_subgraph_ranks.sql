-- uses: pages, edges
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT list_name, page_key, title FROM pages JOIN title_lists USING (title)
), shares AS MATERIALIZED (
    SELECT source.list_name, src, dst,
           1 / count(*) OVER (PARTITION BY source.list_name, src) AS share
    FROM edges
    JOIN members AS source ON source.page_key = src
    JOIN members AS target ON target.page_key = dst AND target.list_name = source.list_name
    UNION ALL
    SELECT list_name, page_key, page_key, 0 FROM members
), ranks(iteration, list_name, page_key, in_edges, rank) AS (
    SELECT 0, list_name, page_key, 0::BIGINT, 1::DOUBLE FROM members
    UNION ALL
    SELECT iteration + 1, list_name, dst, count(*) - 1, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares USING (list_name)
    WHERE src = page_key AND iteration < 5 GROUP BY iteration, list_name, dst
)
SELECT list_name, title, in_edges, rank / avg(rank) OVER (PARTITION BY list_name) AS rank
FROM ranks JOIN members USING (list_name, page_key) WHERE iteration = 5
