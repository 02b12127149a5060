-- uses: pages, edges
SELECT src, source.title AS src_title, dst, target.title AS dst_title, 1::DOUBLE AS weight
FROM edges
JOIN pages AS source ON source.page_key = src
JOIN pages AS target ON target.page_key = dst
