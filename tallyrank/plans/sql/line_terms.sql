-- uses: all_lines
SELECT *, [unicode_lower(run) FOR run IN regexp_extract_all(line, '[\p{L}\p{Nd}_]+')] AS terms
FROM all_lines
