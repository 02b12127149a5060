-- uses: corpus_tokens
SELECT file_id, byte_offset, word FROM corpus_tokens
