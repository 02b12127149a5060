-- uses: read_articles
SELECT *, replace(unicode_lower(title), ' ', '') AS page_key FROM read_articles
