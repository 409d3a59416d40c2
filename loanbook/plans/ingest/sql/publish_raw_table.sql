SELECT
    column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM ${extract_cells}
GROUP BY column_name
