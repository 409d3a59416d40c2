WITH records AS (
    SELECT list_resize(fields, 40) AS fields, row_number() OVER (ORDER BY record_id) <= 100000 AS in_head
    FROM ${csv_fields}
), cells AS (
    SELECT in_head, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell FROM records
), judged AS (
    SELECT *,
        regexp_full_match(cell, '[+-]?[0-9]{1,18}') AS is_bigint,
        regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_double
    FROM cells
)
SELECT
    [
        'member_id', 'loan_amnt', 'funded_amnt', 'funded_amnt_inv', 'installment', 'term', 'int_rate',
        'grade', 'sub_grade', 'purpose', 'title', 'emp_title', 'emp_length', 'home_ownership', 'annual_inc',
        'verification_status', 'addr_state', 'zip_code', 'dti', 'delinq_2yrs', 'earliest_cr_line',
        'inq_last_6mths', 'open_acc', 'pub_rec', 'pub_rec_bankruptcies', 'revol_bal', 'revol_util',
        'total_acc', 'loan_status', 'application_type', 'issue_d', 'out_prncp', 'total_pymnt',
        'total_rec_prncp', 'total_rec_int', 'total_rec_late_fee', 'recoveries', 'last_pymnt_d',
        'last_pymnt_amnt', 'loan_note'
    ][column_no] AS column_name,
    column_no,
    CASE
        WHEN bool_and(is_bigint) FILTER (in_head) THEN 'bigint'
        WHEN bool_and(is_double) FILTER (in_head) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS row_count,
    count(*) - count(cell) AS null_cells,
    CASE inferred_type
        WHEN 'bigint' THEN count(*) FILTER (NOT is_bigint)
        WHEN 'double' THEN count(*) FILTER (NOT is_double)
        ELSE 0
    END AS lost_cells
FROM judged
GROUP BY column_no
