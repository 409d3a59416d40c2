WITH sizes AS (
    SELECT grade, count(*) AS loan_count, coalesce(sum(funded_amount), 0) AS funded_volume,
        avg(interest_rate) AS average_rate
    FROM ${extract_loans}
    GROUP BY grade
)
SELECT sizes.*, default_probability AS default_rate, provision, risk_adjusted_return
FROM sizes
LEFT JOIN ${loss_provision_by_grade} AS losses ON sizes.grade IS NOT DISTINCT FROM losses.grade
LEFT JOIN ${risk_adjusted_return_by_grade} AS gains ON sizes.grade IS NOT DISTINCT FROM gains.grade
