WITH RECURSIVE schedule AS (
    SELECT grade, issue_date, life, is_fully_paid AND life < term_months AS is_early, installment,
        interest_rate / 1200 AS rate, 0 AS month_no, funded_amount AS balance
    FROM ${extract_loans}
    WHERE funded_amount > 0 AND installment > 0 AND interest_rate BETWEEN 0 AND 40 AND term_months IS NOT NULL
        AND life BETWEEN 1 AND 120
    UNION ALL
    SELECT * REPLACE (month_no + 1 AS month_no, greatest(balance + balance * rate - installment, 0) AS balance)
    FROM schedule
    WHERE month_no < life
)
SELECT
    strftime(issue_date + to_months(month_no), '%Y-%m') AS year_month, grade,
    count(*) AS active_loans, sum(balance) AS scheduled_balance,
    count(*) FILTER (is_early AND month_no = life) AS prepaid_loans,
    sum(if(is_early AND month_no = life, balance, 0)) AS prepaid_balance,
    1 - pow(1 - prepaid_balance / nullif(scheduled_balance, 0), 12) AS yearly_prepayment_rate
FROM schedule
WHERE month_no > 0
GROUP BY 1, 2
