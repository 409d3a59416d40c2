WITH judged AS (
    SELECT reported_at::DATE AS report_day,
        loan_status IS NULL OR loan_amount IS NULL OR interest_rate IS NULL AS is_missing,
        loan_status IS NOT NULL AND risk_status = 'unknown' AS is_unknown,
        funded_amount > loan_amount AS is_overfunded,
        interest_rate NOT BETWEEN 0 AND 40 AS has_bad_rate
    FROM ${loan_reports}
)
SELECT
    report_day, count(*) AS report_count, count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (is_unknown) AS unknown_status_count, count(*) FILTER (is_overfunded) AS overfunded_count,
    count(*) FILTER (has_bad_rate) AS bad_rate_count,
    count(*) FILTER (is_missing OR is_unknown OR is_overfunded OR has_bad_rate) AS failed_count
FROM judged
GROUP BY report_day
