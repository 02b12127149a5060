-- uses: extract_links
SELECT DISTINCT src, dst FROM extract_links
