-- uses: line_tokens
WITH placed AS (
    SELECT file_id, byte_offset, generate_subscripts(tokens, 1)::INT AS token_no,
           unnest(tokens) AS word
    FROM (SELECT DISTINCT * FROM line_tokens WHERE vocabulary IS NULL)
), contexts AS (
    SELECT *,
           concat(string_agg(word, ' ') OVER (line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
               AS left_context,
           concat(string_agg(word, ' ') OVER (line ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING))
               AS right_context
    FROM placed WINDOW line AS (PARTITION BY file_id, byte_offset ORDER BY token_no)
)
SELECT * FROM contexts
WHERE word IN (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{Nd}_]+'))
               FROM vocabulary_lines WHERE vocabulary = 'glossary')
