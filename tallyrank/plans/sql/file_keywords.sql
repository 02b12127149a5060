-- uses: inverted_index
WITH scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_id) FROM inverted_index) / n_files) AS score
    FROM inverted_index
)
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, term))::INT AS place,
       term, cnt, score
FROM scored QUALIFY place <= 10
