WITH dated AS (SELECT row_no AS record_id, issue_date::DATE AS issue_date FROM ${csv_loans})
SELECT records.* EXCLUDE (record_id, file_name, is_ragged), issue_date, TIMESTAMP '2025-07-01' AS _loaded_at
FROM ${scan_loan_csv} AS records
JOIN dated USING (record_id)
JOIN ${csv_fields} USING (record_id)
WHERE issue_date <= (SELECT max(issue_date) - INTERVAL 5 YEAR FROM dated)
ORDER BY md5('42-' || array_to_string(
    list_transform(list_resize(fields, 40), lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-'
))
LIMIT 100000
