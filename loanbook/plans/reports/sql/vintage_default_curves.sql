SELECT
    year(issue_date)::INTEGER AS issue_year, age::INTEGER AS months_on_book, count(*) AS loan_count,
    count(*) FILTER (is_default AND life <= age) AS cumulative_defaults,
    cumulative_defaults / loan_count AS cumulative_default_rate
FROM (SELECT issue_date, is_default, life, unnest(range(61)) AS age FROM ${extract_loans})
WHERE issue_date IS NOT NULL
GROUP BY issue_year, age
