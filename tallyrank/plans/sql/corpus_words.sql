SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM corpus_lines
