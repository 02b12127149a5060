-- uses: records
SELECT line_id, article_id, title, xml, body
FROM records WHERE line_id IS NOT NULL AND reason IS NULL
