WITH lines AS (
    SELECT doc_id, coalesce(lang, 'unknown') AS lang,
           regexp_extract_all(unnest(string_split_regex(text, '\r\n|\r|\n')), '[^ \t\f]+') AS words
    FROM documents
), grams AS (
    SELECT doc_id, lang, unnest(words) AS gram, 1 AS n_words FROM lines
    UNION ALL
    SELECT doc_id, lang, unnest(words[:-2]) || ' ' || unnest(words[2:]), 2 FROM lines
)
SELECT lang, gram, n_words, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs
FROM grams GROUP BY ALL
