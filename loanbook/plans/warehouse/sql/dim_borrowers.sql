SELECT
    md5(loan_id) AS borrower_id, loan_id, state, home_ownership, verification_status, annual_income,
    employment_length_years, employment_length_bucket
FROM ${extract_loans}
