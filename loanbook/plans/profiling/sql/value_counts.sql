SELECT
    column_name, cell AS raw_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell NULLS FIRST) AS count_rank
FROM ${extract_cells}
WHERE column_name IN (
    'loan_status', 'emp_length', 'grade', 'term', 'purpose', 'home_ownership', 'zip_code', 'emp_title'
)
GROUP BY column_name, cell
