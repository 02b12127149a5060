-- uses: extract_links
SELECT line_id, link_no, replace(unicode_lower(src), ' ', '') AS src,
       replace(unicode_lower(dst), ' ', '') AS dst, extract_links.dst AS spelling
FROM extract_links
