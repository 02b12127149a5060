-- uses: article_versions
SELECT article_id, title, xml, body, change_id FROM article_versions WHERE stage = 'after'
