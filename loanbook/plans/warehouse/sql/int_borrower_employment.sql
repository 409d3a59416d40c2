SELECT
    loan_id, employment_length_raw, employment_length_years, employment_length_bucket
FROM ${extract_loans}
