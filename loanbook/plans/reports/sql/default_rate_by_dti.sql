SELECT
    dti_bucket, count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    default_count / loan_count AS default_rate
FROM ${extract_loans}
WHERE is_matured
GROUP BY dti_bucket
