SELECT
    if(is_matured, 'matured', 'recent') AS cohort,
    count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    default_count / loan_count AS default_rate, avg(is_current::INTEGER) AS current_share
FROM ${extract_loans}
WHERE issue_date IS NOT NULL
GROUP BY cohort
