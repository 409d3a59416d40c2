WITH contents AS (
    SELECT row_no, [*COLUMNS(* EXCLUDE (row_no, loan_note, loaded_at))] AS content FROM loan_extract
)
SELECT
    borrower_no, count(*) AS loan_count, count(DISTINCT content) AS distinct_loans,
    count(*) FILTER (is_default) AS default_count,
    count(*) FILTER (is_open) AS open_loans, coalesce(sum(outstanding_principal) FILTER (is_open), 0) AS exposure
FROM ${extract_loans} JOIN ${link_repeat_borrowers} USING (row_no) JOIN contents USING (row_no)
GROUP BY borrower_no
HAVING count(*) > 1
