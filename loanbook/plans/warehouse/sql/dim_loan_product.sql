SELECT
    md5(loan_id) AS product_id, loan_id, term_months, purpose, title, application_type
FROM ${extract_loans}
