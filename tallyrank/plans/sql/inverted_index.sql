-- uses: line_terms
WITH lines AS (SELECT DISTINCT file_id, byte_offset, terms FROM line_terms WHERE vocabulary IS NULL)
SELECT term, file_id, count(*) AS cnt, min(byte_offset) AS first_offset,
       count(*) OVER (PARTITION BY term) AS n_files
FROM (SELECT file_id, byte_offset, unnest(terms) AS term FROM lines)
GROUP BY term, file_id
