WITH loans AS ${extract_loans}
SELECT row_no, 'loan_status' AS column_name, raw.loan_status AS raw_value FROM loans WHERE loan_status IS NULL
UNION ALL
SELECT row_no, 'loan_amount', raw.loan_amnt FROM loans WHERE loan_amount IS NULL
UNION ALL
SELECT row_no, 'interest_rate', raw.int_rate FROM loans WHERE interest_rate IS NULL
