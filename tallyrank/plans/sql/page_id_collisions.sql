-- uses: page_ids, pages
SELECT page_key, page_id, page_key IN (SELECT page_key FROM pages) AS is_page,
       count(*) OVER (PARTITION BY page_id) AS n_keys
FROM page_ids QUALIFY n_keys > 1
