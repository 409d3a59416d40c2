WITH names (list) AS (
    SELECT ['loan_amount', 'installment', 'interest_rate', 'annual_income', 'dti', 'revolving_balance',
        'revolving_utilization', 'open_accounts', 'total_accounts']
), loans AS (
    SELECT row_no, [loan_amount, installment, interest_rate, annual_income, dti, revolving_balance,
        revolving_utilization, open_accounts, total_accounts] AS stated
    FROM ${extract_loans}
    WHERE list_count(stated) = 9
), cells AS (
    SELECT *, rank() OVER (PARTITION BY no ORDER BY x) + (count(*) OVER (PARTITION BY no, x) - 1) / 2 AS place
    FROM (SELECT row_no, generate_subscripts(stated, 1) AS no, unnest(stated) AS x FROM loans)
)
SELECT
    list[a.no] AS attribute_a, list[b.no] AS attribute_b, count(*) AS loan_count,
    nullif(corr(a.x, b.x), 'NaN') AS pearson, nullif(corr(a.place, b.place), 'NaN') AS spearman
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.no < b.no, names
GROUP BY 1, 2
