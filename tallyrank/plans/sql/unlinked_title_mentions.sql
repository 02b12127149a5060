-- uses: article_terms, keyed_links
WITH listed AS (
    SELECT DISTINCT title AS listed_title, replace(unicode_lower(title), ' ', '') AS dst,
           [unicode_lower(run) FOR run IN regexp_extract_all(title, '[\p{L}\p{Nd}_]+')] AS terms
    FROM title_lists
), wanted AS (
    SELECT listed_title, dst, len(terms) AS n_terms, generate_subscripts(terms, 1) AS step,
           unnest(terms) AS term
    FROM listed
), placed AS (
    SELECT line_id, page_key, generate_subscripts(terms, 1) AS term_no, unnest(terms) AS term
    FROM article_terms
), mentions AS (
    SELECT line_id, listed_title, dst FROM wanted JOIN placed USING (term) WHERE dst <> page_key
    GROUP BY line_id, listed_title, dst, n_terms, term_no - step HAVING count(*) = n_terms
)
SELECT line_id, listed_title, count(*) AS n_mentions
FROM mentions ANTI JOIN keyed_links USING (line_id, dst)
GROUP BY ALL
