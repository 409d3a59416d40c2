WITH life_table AS (
    SELECT grade, life AS months_on_book,
        (sum(count(*)) OVER (PARTITION BY grade ORDER BY life DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_default) AS default_count, count(*) FILTER (NOT is_default) AS censored_count
    FROM ${extract_loans}
    WHERE issue_date IS NOT NULL
    GROUP BY grade, life
)
SELECT *, product(1 - default_count / at_risk) OVER (PARTITION BY grade ORDER BY months_on_book) AS survival
FROM life_table
