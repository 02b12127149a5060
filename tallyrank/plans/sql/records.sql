WITH cut AS (
    SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR field IN string_split(nullif(rtrim(line, chr(9)), ''), chr(9))] AS fields
    FROM (FROM article_dump UNION ALL BY NAME SELECT DISTINCT * FROM article_changes)
)
SELECT line_id, change_id, change_kind, changed_at, coalesce(len(fields), 0)::INT AS n_fields,
       CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END
           AS article_id,
       fields[2] AS title, fields[4] AS xml, coalesce(fields[5], '') AS body,
       [replace(replace(element, '<target>', ''), '</target>', '') FOR element IN
        regexp_extract_all(fields[4], '<target>[^\n\r\x{85}\x{2028}\x{2029}]+?</target>')]
           AS targets,
       CASE WHEN n_fields < 2 THEN 'no_record'
            WHEN n_fields < 4 THEN 'too_few_fields'
            WHEN article_id IS NULL THEN 'bad_id' END AS reason
FROM cut
