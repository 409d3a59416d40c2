SELECT row_no, issue_date, cutoff_date, loan_amnt, int_rate, grade, loan_status
FROM ${matured_loans}
ORDER BY row_no
LIMIT 5
