-- uses: corpus_words
WITH lines AS (
    SELECT file_id, byte_offset, line, words, count(*) AS copies FROM corpus_words GROUP BY ALL
)
SELECT file_id, file_path, count(byte_offset) AS n_lines,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_resent,
       count(byte_offset) - count(line) AS n_unreadable,
       coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes,
       coalesce(sum(len(words)), 0)::BIGINT AS n_words,
       len(list_distinct(flatten(list(words)))) AS n_distinct_words
FROM lines FULL JOIN corpus_files USING (file_id)
GROUP BY ALL
