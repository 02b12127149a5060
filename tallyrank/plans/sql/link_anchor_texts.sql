-- uses: read_articles, pages, edges
WITH labelled AS (
    SELECT line_id, regexp_extract_all(
        xml, '<target>[^\n\r\x{85}\x{2028}\x{2029}]+?</target>(<label>([^<]+)</label>)?', 2
    ) AS labels
    FROM read_articles
), anchors AS (
    SELECT line_id, generate_subscripts(labels, 1) AS link_no, unnest(labels) AS anchor_text
    FROM labelled
)
SELECT page_key, anchor_text, title, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM anchors JOIN edges USING (line_id, link_no) JOIN pages ON page_key = dst
WHERE anchor_text <> ''
GROUP BY ALL
