-- uses: records
SELECT line_id, generate_subscripts(targets, 1)::INT AS link_no, title AS src,
       unnest(targets) AS dst
FROM records WHERE line_id IS NOT NULL AND reason IS NULL
