-- uses: page_vertices, keyed_links, page_ids
WITH RECURSIVE merged AS MATERIALIZED (
    SELECT page_id, min(title) AS title FROM page_vertices WHERE title <> '' GROUP BY page_id
), links AS MATERIALIZED (
    SELECT source.page_id AS src, target.page_id AS dst
    FROM keyed_links
    JOIN page_ids AS source ON source.page_key = keyed_links.src
    JOIN page_ids AS target ON target.page_key = keyed_links.dst
    WHERE source.page_id IN (SELECT page_id FROM merged)
      AND target.page_id IN (SELECT page_id FROM merged)
), shares AS MATERIALIZED (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links
    UNION ALL
    SELECT page_id, page_id, 0 FROM merged
), ranks(iteration, page_id, rank) AS (
    SELECT 0, page_id, 1::DOUBLE FROM merged
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares ON src = page_id WHERE iteration < 5 GROUP BY iteration, dst
), candidates AS (
    SELECT *, row_number() OVER (ORDER BY round(rank, 6) DESC, title) AS overall_place
    FROM (SELECT page_id, title, rank / avg(rank) OVER () AS rank
          FROM ranks JOIN merged USING (page_id) WHERE iteration = 5)
    QUALIFY overall_place <= (SELECT count(*) FROM links)
)
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY overall_place))::INT AS place,
       page_id, title, rank
FROM (SELECT 'graph' AS report, * FROM candidates
      UNION ALL
      SELECT 'listed', * FROM candidates
      WHERE title IN (SELECT title FROM title_lists WHERE list_name = 'universities'))
QUALIFY place <= 100
