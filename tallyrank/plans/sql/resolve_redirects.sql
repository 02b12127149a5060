-- uses: read_articles, keyed_links, pages
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT src, arg_min(dst, line_id) AS dst
    FROM keyed_links JOIN read_articles USING (line_id)
    WHERE link_no = 1 AND src <> '' AND contains(xml, '<redirect>')
    GROUP BY src
), walks(page_key, final_key, trail) AS (
    SELECT src, dst, [src] FROM pointers
    UNION ALL
    SELECT page_key, dst, list_append(trail, src)
    FROM walks JOIN pointers ON src = final_key WHERE NOT list_contains(trail, src)
), ends AS (
    SELECT * FROM walks WHERE final_key NOT IN (SELECT src FROM pointers)
)
SELECT page_key, title,
       CASE WHEN final_key IS NULL THEN 'loop'
            WHEN final_key IN (SELECT page_key FROM pages) THEN 'resolved'
            ELSE 'broken' END AS status,
       final_key, len(trail)::INT AS hops
FROM pages LEFT JOIN ends USING (page_key)
WHERE page_key IN (SELECT src FROM pointers)
