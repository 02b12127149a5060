-- uses: keyed_articles, keyed_links
WITH encoded AS (
    SELECT page_key,
           [unicode(letter) FOR letter IN regexp_extract_all(page_key, '(?s).')] AS points,
           flatten([CASE WHEN point < 65536 THEN [point]
                         ELSE [55296 + (point - 65536) // 1024, 56320 + point % 1024] END
                    FOR point IN points])::BIGINT[] AS units
    FROM (SELECT page_key FROM keyed_articles UNION SELECT dst FROM keyed_links)
)
SELECT page_key,
       (list_reduce(list_prepend(0, units), lambda state, unit: (31 * state + unit) % 4294967296)
        + 2147483648) % 4294967296 - 2147483648 AS page_id
FROM encoded
