-- uses: records
SELECT line_id, n_fields, reason, reason <> 'no_record' AS fatal
FROM records WHERE line_id IS NOT NULL AND reason IS NOT NULL
