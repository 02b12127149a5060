-- uses: line_terms, stop_terms
WITH counts AS (
    SELECT coalesce(genre, 'unknown') AS genre, term, count(*) AS cnt
    FROM (SELECT file_id, unnest(terms) AS term FROM line_terms WHERE vocabulary IS NULL)
    LEFT JOIN corpus_files USING (file_id)
    ANTI JOIN stop_terms USING (term)
    GROUP BY ALL
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY cnt DESC, term))::INT AS place,
       term, cnt
FROM counts QUALIFY place <= 100
