-- The standard checks on the relations `staged` and `facts`. The dimensions hold the keys of `staged`.
WITH counted (check_name, model_rows, failures) AS (
    SELECT 'unique_stg_loans_loan_id', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM staged GROUP BY loan_id)
    UNION ALL
    SELECT 'unique_fct_loans_loan_id', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM facts GROUP BY loan_id)
    UNION ALL
    SELECT name, model_rows, failures FROM (
        SELECT count(*) AS model_rows,
            count(*) - count(loan_id) AS not_null_stg_loans_loan_id,
            count(*) - count(loan_status) AS not_null_stg_loans_loan_status,
            count(*) - count(loan_amount) AS not_null_stg_loans_loan_amount,
            count(*) - count(interest_rate) AS not_null_stg_loans_interest_rate,
            count(DISTINCT loan_status) FILTER (risk_status = 'unknown') AS accepted_values_stg_loans_loan_status,
            count(*) FILTER (funded_amount > loan_amount) AS assert_funded_not_exceeds_loan_amount,
            count(*) FILTER (interest_rate NOT BETWEEN 0 AND 40) AS assert_interest_rate_in_valid_range
        FROM staged
    ) UNPIVOT (failures FOR name IN (COLUMNS(* EXCLUDE (model_rows))))
    UNION ALL
    SELECT name, model_rows, failures FROM (
        SELECT count(*) AS model_rows,
            count(*) - count(loan_id) AS not_null_fct_loans_loan_id,
            count(*) - count(loan_amount) AS not_null_fct_loans_loan_amount
        FROM facts
    ) UNPIVOT (failures FOR name IN (COLUMNS(* EXCLUDE (model_rows))))
    UNION ALL
    SELECT name || unnest(['borrower_id', 'credit_profile_id', 'product_id']), model_rows, failures FROM (
        SELECT count(*) AS model_rows,
            count(*) - count(md5(loan_id)) AS not_null_fct_loans_,
            count(*) FILTER (md5(loan_id) NOT IN (SELECT md5(loan_id) FROM staged)) AS relationships_fct_loans_
        FROM facts
    ) UNPIVOT (failures FOR name IN (COLUMNS(* EXCLUDE (model_rows))))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counted
