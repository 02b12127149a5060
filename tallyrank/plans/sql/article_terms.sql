-- uses: read_articles
SELECT line_id, replace(unicode_lower(title), ' ', '') AS page_key,
       [unicode_lower(run) FOR run IN regexp_extract_all(body, '[\p{L}\p{Nd}_]+')] AS terms
FROM read_articles
