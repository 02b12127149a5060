-- uses: boundary_token_count
SELECT unicode_lower(word) AS term, sum(cnt)::BIGINT AS cnt, count(*) AS n_spellings,
       first(word ORDER BY cnt DESC, word) AS top_spelling
FROM boundary_token_count WHERE is_word GROUP BY term
