-- uses: article_versions
WITH RECURSIVE merged AS MATERIALIZED (
    SELECT stage, replace(unicode_lower(title), ' ', '') AS page_key, min(title) AS title
    FROM article_versions WHERE title <> '' GROUP BY ALL
), links AS (
    SELECT stage, replace(unicode_lower(title), ' ', '') AS src,
           replace(unicode_lower(target), ' ', '') AS page_key
    FROM article_versions, unnest(targets) AS linked(target) WHERE title <> ''
), shares AS MATERIALIZED (
    SELECT stage, src, page_key AS dst, 1 / count(*) OVER (PARTITION BY stage, src) AS share
    FROM links SEMI JOIN merged USING (stage, page_key)
    UNION ALL
    SELECT stage, page_key, page_key, 0 FROM merged
), ranks(iteration, stage, page_key, rank) AS (
    SELECT 0, stage, page_key, 1::DOUBLE FROM merged
    UNION ALL
    SELECT iteration + 1, stage, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares USING (stage)
    WHERE src = page_key AND iteration < 5 GROUP BY iteration, stage, dst
)
SELECT page_key, arg_min(title, stage) AS title, min(rank) FILTER (stage = 'before') AS old_rank,
       min(rank) FILTER (stage = 'after') AS new_rank
FROM (SELECT stage, page_key, title, rank / avg(rank) OVER (PARTITION BY stage) AS rank
      FROM ranks JOIN merged USING (stage, page_key) WHERE iteration = 5)
GROUP BY page_key
