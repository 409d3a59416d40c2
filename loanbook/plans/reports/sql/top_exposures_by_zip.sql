SELECT
    zip_code,
    (row_number() OVER (PARTITION BY zip_code ORDER BY outstanding_principal DESC, row_no))::INTEGER AS zip_rank,
    row_no, risk_status, outstanding_principal,
    outstanding_principal / sum(outstanding_principal) OVER (PARTITION BY zip_code) AS zip_share
FROM ${extract_loans}
WHERE is_open
QUALIFY zip_rank <= 5
