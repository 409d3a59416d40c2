SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(credit_risk_tier) = 0, 'credit_risk_tier', NULL),
        if(grouping(dti_bucket) = 0, 'dti_bucket', NULL),
        if(grouping(employment_length_bucket) = 0, 'employment_length_bucket', NULL),
        if(grouping(term_months) = 0, 'term_months', NULL),
        if(grouping(purpose) = 0, 'purpose', NULL)
    ), ''), 'all') AS grouped_by,
    credit_risk_tier, dti_bucket, employment_length_bucket, term_months, purpose,
    count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    default_count / loan_count AS default_rate, coalesce(sum(funded_amount), 0) AS funded_volume
FROM ${extract_loans}
WHERE is_matured
GROUP BY CUBE (credit_risk_tier, dti_bucket, employment_length_bucket, term_months, purpose)
HAVING count(*) > 0
