-- uses: pages, edges
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT *, EXISTS (FROM title_lists AS entry
                      WHERE list_name = 'universities' AND entry.title = pages.title) AS is_listed
    FROM pages
), shares AS MATERIALIZED (
    SELECT src, dst, 1 / out_degree AS share, 0::DOUBLE AS bonus FROM edges
    UNION ALL
    SELECT page_key, page_key, 0, if(is_listed, 0.15, 0) FROM marked
), ranks(iteration, page_key, rank) AS (
    SELECT 0, page_key, is_listed::DOUBLE FROM marked
    UNION ALL
    SELECT iteration + 1, dst, sum(bonus + 0.85 * rank * share)
    FROM ranks JOIN shares ON src = page_key WHERE iteration < 5 GROUP BY iteration, dst
)
SELECT page_key, title, is_listed, coalesce(rank / nullif(avg(rank) OVER (), 0), 0) AS rank
FROM ranks JOIN marked USING (page_key) WHERE iteration = 5
