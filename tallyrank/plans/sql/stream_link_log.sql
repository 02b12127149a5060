-- uses: usable_changes
SELECT change_id, generate_subscripts(targets, 1)::INT AS link_no, article_id, title AS src,
       unnest(targets) AS dst
FROM usable_changes WHERE change_kind = 'upsert'
