-- uses: keyed_articles, page_ids
SELECT line_id, title, page_key, page_id FROM keyed_articles JOIN page_ids USING (page_key)
