-- uses: corpus_words
SELECT file_id, byte_offset, unnest(words) AS word FROM corpus_words
