-- uses: records, usable_changes
WITH loaded AS (
    SELECT * FROM records WHERE line_id IS NOT NULL AND reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY article_id)
), deciding AS (
    SELECT * FROM usable_changes
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT 'before' AS stage, * FROM loaded
UNION ALL
SELECT 'after', * FROM loaded ANTI JOIN deciding USING (article_id)
UNION ALL
SELECT 'after', * FROM deciding WHERE change_kind = 'upsert'
