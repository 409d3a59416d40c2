SELECT
    max(row_count) AS row_count, max(column_no) AS column_count,
    string_agg(column_name || ' ' || data_type, ', ' ORDER BY column_no) AS "columns"
FROM ${null_profile}
