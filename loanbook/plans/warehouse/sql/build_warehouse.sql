SELECT
    loan_id, loan_amount, interest_rate, is_default, risk_status, state, employment_length_bucket, grade,
    credit_risk_tier, dti_bucket, term_months, purpose, strftime(issue_date, '%Y-%m') AS year_month
FROM ${extract_loans}
