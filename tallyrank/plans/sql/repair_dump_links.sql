-- uses: extract_links, pages
SELECT line_id, link_no, dst, title AS new_dst
FROM (SELECT *, replace(replace(split_part(dst, '#', 1), '&amp;', '&'), '_', ' ') AS cleaned
      FROM extract_links)
JOIN pages ON page_key = replace(unicode_lower(cleaned), ' ', '')
WHERE replace(unicode_lower(dst), ' ', '') NOT IN (SELECT page_key FROM pages)
