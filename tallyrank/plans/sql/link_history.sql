-- uses: records, usable_changes
WITH versions AS (
    (SELECT article_id, NULL AS changed_at, targets
     FROM records WHERE line_id IS NOT NULL AND reason IS NULL
     QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY line_id DESC) = 1)
    UNION ALL
    (SELECT article_id, changed_at, if(change_kind = 'delete', [], targets) FROM usable_changes
     QUALIFY row_number() OVER (PARTITION BY article_id, changed_at ORDER BY change_id DESC) = 1)
), numbered AS (
    SELECT *, row_number() OVER in_time AS version_no, lead(changed_at) OVER in_time AS until
    FROM versions WINDOW in_time AS (PARTITION BY article_id ORDER BY changed_at NULLS FIRST)
), runs AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY article_id, dst ORDER BY version_no) AS run
    FROM (SELECT *, unnest(list_distinct(targets)) AS dst FROM numbered)
)
SELECT article_id, dst,
       (row_number() OVER (PARTITION BY article_id, dst ORDER BY run))::INT AS period_no,
       first(changed_at ORDER BY version_no) AS valid_from,
       last(until ORDER BY version_no) AS valid_to
FROM runs GROUP BY article_id, dst, run
