WITH reports AS ${loan_reports}, states AS (
    SELECT month, risk_status, outstanding_principal
    FROM (SELECT DISTINCT date_trunc('month', reported_at) AS month FROM reports)
    JOIN reports ON reported_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, loan_hash ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT
    strftime(month, '%Y-%m') AS year_month, risk_status, count(*) AS loan_count,
    coalesce(sum(outstanding_principal), 0) AS outstanding_principal
FROM states
GROUP BY ALL
