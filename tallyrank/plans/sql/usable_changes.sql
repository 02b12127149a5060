-- uses: records
SELECT * FROM records
WHERE change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL AND reason IS NULL
