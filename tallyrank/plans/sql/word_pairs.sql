-- uses: corpus_pairs
SELECT file_id, byte_offset, first_word || ' ' || second_word AS pair FROM corpus_pairs
