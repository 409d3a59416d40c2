WITH loans AS (
    SELECT DISTINCT issue_date, funded_amount, interest_rate,
        raw.issue_d, raw.loan_amnt, raw.funded_amnt, raw.term, raw.int_rate, raw.installment,
        raw.annual_inc, raw.zip_code, raw.dti, raw.emp_title, raw.title, raw.revol_bal
    FROM ${loan_reports}
)
SELECT
    strftime(issue_date, '%Y-%m') AS year_month, count(*) AS loan_count,
    coalesce(sum(funded_amount), 0) AS funded_volume, avg(interest_rate) AS average_rate
FROM loans
WHERE issue_date IS NOT NULL
GROUP BY year_month
