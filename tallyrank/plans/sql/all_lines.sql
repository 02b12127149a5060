SELECT file_id, byte_offset, written_at, arrived_at, NULL AS vocabulary, line FROM corpus_lines
UNION ALL BY NAME
SELECT vocabulary, line FROM vocabulary_lines
