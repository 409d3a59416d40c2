WITH reports AS ${loan_reports}, states AS (
    SELECT month, loan_hash, risk_status, outstanding_principal AS balance, total_received_interest AS interest
    FROM (SELECT DISTINCT date_trunc('month', reported_at) AS month FROM reports)
    JOIN reports ON reported_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, loan_hash ORDER BY reported_at DESC, report_id DESC) = 1
), compared AS (
    SELECT month, coalesce(balance, 0) AS present, coalesce(lag(balance) OVER loan, 0) AS earlier,
        interest - lag(interest) OVER loan AS collected,
        CASE
            WHEN lag(month) OVER loan IS NULL THEN 'added'
            WHEN balance IS NULL OR lag(balance) OVER loan IS NULL OR present > earlier THEN 'adjusted'
            WHEN risk_status = 'default' THEN 'charged_off'
            ELSE 'repaid'
        END AS cause
    FROM states
    WINDOW loan AS (PARTITION BY loan_hash ORDER BY month)
)
SELECT
    strftime(month, '%Y-%m') AS year_month,
    round(sum(earlier), 2) AS opening_balance,
    round(sum(if(cause = 'added', present, 0)), 2) AS added,
    round(sum(if(cause = 'adjusted', present - earlier, 0)), 2) AS adjusted,
    round(sum(if(cause = 'charged_off', earlier - present, 0)), 2) AS charged_off,
    round(sum(if(cause = 'repaid', earlier - present, 0)), 2) AS repaid,
    round(sum(present), 2) AS closing_balance,
    round(coalesce(sum(collected), 0), 2) AS interest_collected
FROM compared
GROUP BY month
