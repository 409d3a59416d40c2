WITH RECURSIVE profiles AS (
    SELECT row_no, nullif(lower(trim(COLUMNS(['earliest_cr_line', 'zip_code', 'emp_title', 'annual_inc']), ' ')), '')
    FROM loan_extract
), links AS (
    SELECT a.row_no AS here, b.row_no AS there
    FROM profiles AS a JOIN profiles AS b USING (earliest_cr_line)
    WHERE if(a.zip_code = b.zip_code, 1, 0) + if(a.emp_title = b.emp_title, 1, 0)
        + if(a.annual_inc = b.annual_inc, 1, 0) >= 2
), reach (row_no, reached) AS (
    SELECT row_no, row_no FROM loan_extract
    UNION
    SELECT there, reached FROM reach JOIN links ON here = row_no WHERE reached < there
)
SELECT row_no, min(reached) AS borrower_no, count(*) OVER (PARTITION BY min(reached)) AS borrower_loans
FROM reach
GROUP BY row_no
