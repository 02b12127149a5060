-- uses: keyed_links
SELECT src, dst, spelling FROM keyed_links
