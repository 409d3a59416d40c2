-- A loan's states in two consecutive calendar months.
WITH states AS (
    SELECT loan_hash, date_trunc('month', reported_at) AS month, risk_status, credit_risk_tier, outstanding_principal
    FROM ${loan_reports}
    QUALIFY row_number() OVER (PARTITION BY loan_hash, month ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT
    earlier.risk_status AS from_status, later.risk_status AS to_status,
    earlier.credit_risk_tier, earlier.outstanding_principal
FROM states AS earlier
JOIN states AS later ON later.loan_hash = earlier.loan_hash AND later.month = earlier.month + INTERVAL 1 MONTH
