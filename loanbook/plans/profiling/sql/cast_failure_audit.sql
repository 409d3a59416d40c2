WITH readable AS (
    SELECT * FROM (
        SELECT row_no,
            loan_amount IS NOT NULL AS loan_amnt, funded_amount IS NOT NULL AS funded_amnt,
            funded_amount_investors IS NOT NULL AS funded_amnt_inv, installment IS NOT NULL AS installment,
            term_months IS NOT NULL AS term, interest_rate IS NOT NULL AS int_rate,
            annual_income IS NOT NULL AS annual_inc, dti IS NOT NULL AS dti,
            delinquencies_2yrs IS NOT NULL AS delinq_2yrs,
            earliest_credit_line_date IS NOT NULL AS earliest_cr_line,
            inquiries_last_6mths IS NOT NULL AS inq_last_6mths, open_accounts IS NOT NULL AS open_acc,
            public_records IS NOT NULL AS pub_rec,
            public_record_bankruptcies IS NOT NULL AS pub_rec_bankruptcies,
            revolving_balance IS NOT NULL AS revol_bal, revolving_utilization IS NOT NULL AS revol_util,
            total_accounts IS NOT NULL AS total_acc, issue_date IS NOT NULL AS issue_d,
            outstanding_principal IS NOT NULL AS out_prncp, total_payment IS NOT NULL AS total_pymnt,
            total_received_principal IS NOT NULL AS total_rec_prncp,
            total_received_interest IS NOT NULL AS total_rec_int,
            total_received_late_fee IS NOT NULL AS total_rec_late_fee, recoveries IS NOT NULL AS recoveries,
            last_payment_date IS NOT NULL AS last_pymnt_d,
            last_payment_amount IS NOT NULL AS last_pymnt_amnt
        FROM ${extract_loans}
    ) UNPIVOT (is_parsed FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), counts AS (
    SELECT column_name, cell, is_parsed, cell IS NOT NULL AND NOT is_parsed AS has_failed, count(*) AS n
    FROM readable JOIN ${extract_cells} USING (row_no, column_name)
    GROUP BY ALL
)
SELECT
    column_name, sum(if(cell IS NULL, n, 0))::BIGINT AS null_count, sum(if(is_parsed, n, 0))::BIGINT AS parsed_count,
    sum(if(has_failed, n, 0))::BIGINT AS failed_count,
    first(cell ORDER BY n DESC, cell) FILTER (has_failed) AS top_failed_value
FROM counts
GROUP BY column_name
