SELECT
    strftime(issue_date, '%Y-%m') AS year_month,
    count(*) AS loan_count, coalesce(sum(loan_amount), 0) AS requested_volume,
    coalesce(sum(funded_amount), 0) AS funded_volume, avg(interest_rate) AS average_rate
FROM ${extract_loans}
WHERE issue_date IS NOT NULL
GROUP BY year_month
