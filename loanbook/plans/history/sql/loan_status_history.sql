WITH standing AS (
    SELECT loan_hash, reported_at, arg_max(risk_status, report_id) AS risk_status
    FROM ${loan_reports}
    GROUP BY loan_hash, reported_at
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_hash ORDER BY reported_at)
        - row_number() OVER (PARTITION BY loan_hash, risk_status ORDER BY reported_at) AS run_no
    FROM standing
)
SELECT
    loan_hash, min(reported_at) AS valid_from,
    lead(min(reported_at)) OVER (PARTITION BY loan_hash ORDER BY min(reported_at)) AS valid_to,
    risk_status, valid_to IS NULL AS is_latest, count(*) AS report_count
FROM numbered
GROUP BY loan_hash, risk_status, run_no
