WITH cut AS (
    SELECT upload_id, string_split_regex(file_text, '\r\n|\r|\n') AS lines,
           regexp_extract_all(file_text, '\r\n|\r|\n') AS endings
    FROM text_uploads
    WHERE left(string_split(file_path, '/')[-1], 1) NOT IN ('_', '.')
), lines AS (
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           unnest(endings) AS ending
    FROM cut
)
SELECT upload_id, line_no,
       coalesce(sum(strlen(line || ending)) OVER earlier, 0)::BIGINT AS byte_offset, line
FROM lines
WHERE line <> '' OR ending IS NOT NULL
WINDOW earlier AS (
    PARTITION BY upload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
