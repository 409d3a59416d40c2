WITH identities AS (
    SELECT row_no, report_id, [*COLUMNS(* EXCLUDE (
        row_no, loan_note, loaded_at, report_id, load_no, reported_at, loan_status, out_prncp, total_pymnt,
        total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, last_pymnt_d, last_pymnt_amnt
    ))] AS identity
    FROM (FROM loan_extract UNION BY NAME FROM loan_loads)
), book AS (
    SELECT *, count(*) FILTER (NOT is_resolved) OVER (PARTITION BY identity) AS candidates
    FROM ${extract_loans} JOIN identities USING (row_no)
), latest AS (
    SELECT identity, risk_status AS reported_status, outstanding_principal AS reported_balance
    FROM ${loan_reports} JOIN identities USING (report_id)
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT
    risk_status AS stored_status,
    CASE WHEN reported_status IS NULL THEN risk_status WHEN candidates = 1 THEN reported_status ELSE 'ambiguous' END
        AS latest_status,
    count(*) AS loan_count,
    coalesce(sum(outstanding_principal), 0) AS stored_balance,
    coalesce(sum(if(reported_status IS NOT NULL AND candidates = 1, reported_balance, outstanding_principal)), 0)
        AS latest_balance
FROM book LEFT JOIN latest ON book.identity = latest.identity AND NOT is_resolved
GROUP BY ALL
