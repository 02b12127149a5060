-- uses: corpus_words
WITH phrases AS (
    SELECT DISTINCT regexp_extract_all(line, '[^ \t\n\r\f]+') AS words,
           array_to_string(words, ' ') AS phrase
    FROM vocabulary_lines WHERE vocabulary = 'phrases' AND len(words) > 0
), wanted AS (
    SELECT phrase, len(words) AS n_words, generate_subscripts(words, 1) AS step,
           unnest(words) AS word
    FROM phrases
), placed AS (
    SELECT line_no, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT row_number() OVER () AS line_no, words FROM corpus_words)
), matches AS (
    SELECT phrase, line_no FROM wanted JOIN placed USING (word)
    GROUP BY phrase, n_words, line_no, word_no - step HAVING count(*) = n_words
)
SELECT phrase, count(line_no) AS cnt FROM phrases LEFT JOIN matches USING (phrase) GROUP BY phrase
