-- The relation `loans` as fact rows, with their load.
SELECT
    loan_id, md5(loan_id) AS borrower_id, md5(loan_id) AS credit_profile_id, md5(loan_id) AS product_id,
    issue_date, loan_amount, funded_amount, interest_rate, installment, outstanding_principal,
    total_payment, total_received_principal, total_received_interest, recoveries, is_default, is_fully_paid,
    is_late, is_current, risk_status, load_no
FROM loans
