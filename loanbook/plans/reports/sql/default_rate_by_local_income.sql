WITH ranked AS (
    SELECT is_default, annual_income,
        rank() OVER (PARTITION BY zip_code ORDER BY annual_income) - 1 AS poorer,
        count(*) OVER (PARTITION BY zip_code) AS neighbours
    FROM ${extract_loans}
    WHERE is_matured AND zip_code IS NOT NULL AND annual_income IS NOT NULL
)
SELECT
    (10 * poorer // neighbours + 1)::INTEGER AS income_decile,
    count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    default_count / loan_count AS default_rate, avg(annual_income) AS average_income
FROM ranked
GROUP BY income_decile
