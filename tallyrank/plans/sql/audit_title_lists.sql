-- uses: pages
SELECT list_name, entry.title, count(*) AS n_entries,
       CASE WHEN pages.title IS NULL THEN 'missing'
            WHEN pages.title = entry.title THEN 'exact' ELSE 'variant' END AS status,
       pages.title AS page_title
FROM title_lists AS entry LEFT JOIN pages ON page_key = replace(unicode_lower(entry.title), ' ', '')
WHERE entry.title IS NOT NULL
GROUP BY ALL
