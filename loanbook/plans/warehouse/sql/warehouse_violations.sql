-- A build gives every loan a unique id and its keys, so the checks on those have nothing to list.
WITH first_build AS ${extract_loans}, staged AS (
    SELECT * FROM ${loan_reports} WHERE load_no = (SELECT max(load_no) FROM loan_loads)
), facts AS (
    SELECT loan_id, loan_amount FROM first_build
    UNION ALL
    SELECT loan_id, loan_amount FROM staged
    WHERE issue_date > (SELECT coalesce(max(issue_date), '-infinity') FROM first_build)
), found AS (
    SELECT 'accepted_values_stg_loans_loan_status' AS check_name, loan_status AS failed_value, count(*) AS n_records
    FROM staged WHERE risk_status = 'unknown' AND loan_status IS NOT NULL GROUP BY loan_status
    UNION ALL BY NAME
    SELECT 'not_null_stg_loans_loan_status' AS check_name, loan_id FROM staged WHERE loan_status IS NULL
    UNION ALL BY NAME
    SELECT 'not_null_stg_loans_loan_amount' AS check_name, loan_id FROM staged WHERE loan_amount IS NULL
    UNION ALL BY NAME
    SELECT 'not_null_stg_loans_interest_rate' AS check_name, loan_id FROM staged WHERE interest_rate IS NULL
    UNION ALL BY NAME
    SELECT 'not_null_fct_loans_loan_amount' AS check_name, loan_id FROM facts WHERE loan_amount IS NULL
    UNION ALL BY NAME
    SELECT 'relationships_fct_loans_' || unnest(['borrower_id', 'credit_profile_id', 'product_id']) AS check_name,
        loan_id, md5(loan_id) AS failed_value
    FROM facts WHERE loan_id NOT IN (SELECT loan_id FROM staged)
    UNION ALL BY NAME
    SELECT 'assert_funded_not_exceeds_loan_amount' AS check_name, loan_id, loan_amount, funded_amount
    FROM staged WHERE funded_amount > loan_amount
    UNION ALL BY NAME
    SELECT 'assert_interest_rate_in_valid_range' AS check_name, loan_id, interest_rate
    FROM staged WHERE interest_rate NOT BETWEEN 0 AND 40
)
SELECT check_name, loan_id, failed_value, coalesce(n_records, 1) AS n_records, loan_amount, funded_amount, interest_rate
FROM found
