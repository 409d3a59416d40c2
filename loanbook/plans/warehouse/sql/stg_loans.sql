SELECT
    loan_id, member_id, loan_amount, funded_amount, funded_amount_investors, installment, term_months,
    interest_rate, grade, sub_grade, purpose, title, employer_title, employment_length_raw, home_ownership,
    annual_income, verification_status, state, zip_code, dti, delinquencies_2yrs, earliest_credit_line_date,
    inquiries_last_6mths, open_accounts, public_records, public_record_bankruptcies, revolving_balance,
    revolving_utilization, total_accounts, loan_status, application_type, issue_date, outstanding_principal,
    total_payment, total_received_principal, total_received_interest, total_received_late_fee, recoveries,
    last_payment_date, last_payment_amount, loaded_at AS _loaded_at
FROM ${extract_loans}
