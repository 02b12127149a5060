SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS fields
FROM article_dump WHERE len(fields) > 1
