WITH dates AS (
    SELECT row_no, issue_date::DATE AS issue_date, (max(issue_date) OVER () - INTERVAL 5 YEAR)::DATE AS cutoff_date
    FROM ${extract_loans}
)
SELECT * FROM loan_extract JOIN dates USING (row_no) WHERE issue_date <= cutoff_date
