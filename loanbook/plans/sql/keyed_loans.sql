-- The relation raw_loans with its keys. Collisions are ranked within each load_no.
WITH hashed AS (
    SELECT *, md5(array_to_string(list_transform([
        issue_d, loan_amnt, funded_amnt, term, int_rate, installment, annual_inc, zip_code, dti, emp_title,
        title, revol_bal
    ], lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-')) AS loan_hash
    FROM raw_loans
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_no, loan_hash ORDER BY
        member_id NULLS FIRST, funded_amnt_inv NULLS FIRST, grade NULLS FIRST, sub_grade NULLS FIRST,
        purpose NULLS FIRST, emp_length NULLS FIRST, home_ownership NULLS FIRST,
        verification_status NULLS FIRST, addr_state NULLS FIRST, delinq_2yrs NULLS FIRST,
        earliest_cr_line NULLS FIRST, inq_last_6mths NULLS FIRST, open_acc NULLS FIRST, pub_rec NULLS FIRST,
        pub_rec_bankruptcies NULLS FIRST, revol_util NULLS FIRST, total_acc NULLS FIRST,
        loan_status NULLS FIRST, application_type NULLS FIRST, out_prncp NULLS FIRST,
        total_pymnt NULLS FIRST, total_rec_prncp NULLS FIRST, total_rec_int NULLS FIRST,
        total_rec_late_fee NULLS FIRST, recoveries NULLS FIRST, last_pymnt_d NULLS FIRST,
        last_pymnt_amnt NULLS FIRST, row_no
    ) AS collision_rank
    FROM hashed
)
SELECT *, md5(loan_hash || '-' || collision_rank) AS loan_id
FROM ranked
