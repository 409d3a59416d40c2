-- The files' records stand in for the extract, so that its profiles apply to them.
WITH records AS ${scan_csv}, loan_extract AS (
    SELECT *, row_number() OVER () AS row_no, NULL::TIMESTAMP AS loaded_at FROM records
)
SELECT 'shape' AS section, NULL::VARCHAR AS item, 'rows' AS statistic, count(*)::DOUBLE AS value FROM records
UNION ALL
SELECT 'shape', NULL, 'columns', 40
UNION ALL
SELECT 'nulls', name, 'null_pct', 100 * (count(*) - count(cell)) / count(*)
FROM records UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*))) GROUP BY name
UNION ALL
SELECT 'loan_status', loan_status, 'count', count(*) FROM records GROUP BY loan_status
UNION ALL
SELECT 'emp_length', emp_length, 'count', count(*) FROM records GROUP BY emp_length
UNION ALL
SELECT 'rate_histogram', bin_no::VARCHAR, statistic, value
FROM ${rate_histogram} UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (bin_no))))
UNION ALL
SELECT 'rate_by_grade', grade, statistic, value
FROM ${rate_summary_by_grade} UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (grade))))
