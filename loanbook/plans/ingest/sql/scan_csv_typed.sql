WITH records AS (
    SELECT parsed.* EXCLUDE (record_id, file_name, is_ragged),
        row_number() OVER (ORDER BY parsed.file_name, record_no, record_id) <= 100000 AS in_head
    FROM ${scan_loan_csv} AS parsed JOIN loan_csv USING (record_id)
), cells AS (
    SELECT *,
        regexp_full_match(cell, '[+-]?[0-9]{1,18}') AS is_bigint,
        regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_double
    FROM records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (in_head))))
), types AS (
    SELECT column_name, CASE
        WHEN bool_and(is_bigint) FILTER (in_head) THEN 'bigint'
        WHEN bool_and(is_double) FILTER (in_head) THEN 'double'
        ELSE 'string'
    END AS stored_type
    FROM cells
    GROUP BY column_name
), typed AS (
    SELECT column_name, stored_type, if(stored_type = 'string', cell, NULL) AS text,
        if(stored_type = 'bigint' AND is_bigint OR stored_type = 'double' AND is_double, cell, NULL)::DOUBLE AS read,
        if(isfinite(read), read, NULL) AS number
    FROM cells JOIN types USING (column_name)
)
SELECT
    column_name, stored_type, count(*) AS row_count, count(*) - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM typed
GROUP BY ALL
