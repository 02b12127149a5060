-- uses: corpus_words
SELECT file_id, byte_offset, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
FROM corpus_words
