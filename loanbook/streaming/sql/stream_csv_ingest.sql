SELECT
    raw.file_name, count(issue_date) AS loaded_count, count(*) - count(issue_date) AS rejected_count,
    coalesce(sum(funded_amount) FILTER (issue_date IS NOT NULL), 0) AS funded_volume,
    max(issue_date)::DATE AS latest_issue
FROM ${csv_loans}
GROUP BY ALL
