SELECT
    year(issue_date)::INTEGER AS issue_year, count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    coalesce(sum(funded_amount), 0) AS funded_volume, min(issue_date) AS first_issue, max(issue_date) AS last_issue,
    min(loan_id) AS min_loan_id, max(loan_id) AS max_loan_id
FROM ${extract_loans}
GROUP BY ALL
