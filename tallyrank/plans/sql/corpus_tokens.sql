-- uses: line_tokens
SELECT file_id, byte_offset, written_at, arrived_at, unnest(tokens) AS word
FROM line_tokens WHERE vocabulary IS NULL
