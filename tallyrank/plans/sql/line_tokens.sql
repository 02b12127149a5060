-- uses: all_lines
SELECT *, list_filter(
    string_split(
        regexp_replace(
            line, '[\t-\r ]*([\p{L}\p{Nd}_]+)[\t-\r ]*', chr(10) || '\1' || chr(10), 'g'),
        chr(10)),
    lambda token: token <> '') AS tokens
FROM all_lines
