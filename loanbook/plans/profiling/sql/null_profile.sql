WITH counts AS (
    SELECT * FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM loan_extract)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
), layout AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
        replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE loan_extract)
)
SELECT
    column_name, column_no, data_type, row_count, row_count - filled AS null_count,
    100 * (row_count - filled) / nullif(row_count, 0) AS null_pct
FROM layout JOIN counts USING (column_name)
