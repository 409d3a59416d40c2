WITH loans AS ${extract_loans}, populations AS (
    (SELECT 'head' AS population, loan_status FROM loans ORDER BY row_no LIMIT 100000)
    UNION ALL
    (SELECT 'matured', loan_status FROM loans WHERE is_matured)
    UNION ALL
    (SELECT 'sample', loan_status FROM loans WHERE is_matured ORDER BY md5('42-' || row_no) LIMIT 100000)
)
SELECT
    population, loan_status, count(*) AS loan_count, count(*) / sum(count(*)) OVER (PARTITION BY population) AS share,
    (row_number() OVER (PARTITION BY population ORDER BY count(*) DESC, loan_status NULLS FIRST))::INTEGER
        AS count_rank
FROM populations
GROUP BY population, loan_status
