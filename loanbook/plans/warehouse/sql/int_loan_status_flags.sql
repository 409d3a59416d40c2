SELECT
    loan_id, loan_status, is_fully_paid, is_default, is_late, is_in_grace_period, is_current, risk_status
FROM ${extract_loans}
