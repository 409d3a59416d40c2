WITH cells AS ${attribute_values}, vintages AS (
    SELECT attribute, year(issue_date)::INTEGER AS issue_year, count(*) AS loan_count
    FROM cells
    WHERE NOT is_matured
    GROUP BY ALL
), baselines AS (
    SELECT attribute, count(*) AS matured_count FROM cells WHERE is_matured GROUP BY attribute
), shares AS (
    SELECT attribute, issue_year, loan_count,
        greatest(count(*) FILTER (is_matured) / matured_count, 0.0001) AS expected,
        greatest(count(*) FILTER (NOT is_matured AND year(issue_date) = issue_year) / loan_count, 0.0001) AS actual
    FROM vintages JOIN baselines USING (attribute) JOIN cells USING (attribute)
    GROUP BY attribute, issue_year, loan_count, matured_count, attribute_value
)
SELECT attribute, issue_year, loan_count, sum((actual - expected) * ln(actual / expected)) AS stability_index
FROM shares
GROUP BY ALL
