-- The relation raw_loans keyed and typed. The struct `raw` keeps each row's source text.
WITH parsed AS (
    SELECT *,
        keyed AS raw,
        list_transform([
            loan_amnt, funded_amnt, funded_amnt_inv, installment, replace(term, 'months', ''),
            replace(int_rate, '%', ''), annual_inc, dti, delinq_2yrs, inq_last_6mths, open_acc, pub_rec,
            pub_rec_bankruptcies, revol_bal, replace(revol_util, '%', ''), total_acc, out_prncp,
            total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, last_pymnt_amnt
        ], lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END) AS numbers,
        list_transform([earliest_cr_line, issue_d, last_pymnt_d], lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[A-Za-z]{3}-[0-9]{4} *') AND cell NOT LIKE '%0000%'
            THEN try_strptime(trim(cell), '%b-%Y')
        END) AS months
    FROM ${keyed_loans} AS keyed
)
SELECT
    raw, row_no, load_no, loaded_at, loan_hash, collision_rank, loan_id,
    member_id,
    numbers[1] AS loan_amount,
    numbers[2] AS funded_amount,
    numbers[3] AS funded_amount_investors,
    numbers[4] AS installment,
    try_cast(round(numbers[5]) AS INTEGER) AS term_months,
    numbers[6] AS interest_rate,
    grade,
    sub_grade,
    purpose,
    title,
    emp_title AS employer_title,
    emp_length AS employment_length_raw,
    home_ownership,
    numbers[7] AS annual_income,
    verification_status,
    addr_state AS state,
    zip_code,
    numbers[8] AS dti,
    try_cast(round(numbers[9]) AS INTEGER) AS delinquencies_2yrs,
    months[1] AS earliest_credit_line_date,
    try_cast(round(numbers[10]) AS INTEGER) AS inquiries_last_6mths,
    try_cast(round(numbers[11]) AS INTEGER) AS open_accounts,
    try_cast(round(numbers[12]) AS INTEGER) AS public_records,
    try_cast(round(numbers[13]) AS INTEGER) AS public_record_bankruptcies,
    numbers[14] AS revolving_balance,
    numbers[15] AS revolving_utilization,
    try_cast(round(numbers[16]) AS INTEGER) AS total_accounts,
    loan_status,
    application_type,
    months[2] AS issue_date,
    numbers[17] AS outstanding_principal,
    numbers[18] AS total_payment,
    numbers[19] AS total_received_principal,
    numbers[20] AS total_received_interest,
    numbers[21] AS total_received_late_fee,
    numbers[22] AS recoveries,
    months[3] AS last_payment_date,
    numbers[23] AS last_payment_amount
FROM parsed
