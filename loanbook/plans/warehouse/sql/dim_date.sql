SELECT DISTINCT
    issue_date AS date_day, year(issue_date) AS year, month(issue_date) AS month, quarter(issue_date) AS quarter,
    monthname(issue_date) AS month_name, strftime(issue_date, '%Y-%m') AS year_month
FROM ${extract_loans}
WHERE issue_date IS NOT NULL
