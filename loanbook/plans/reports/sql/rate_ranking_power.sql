-- The AUC by the rank-sum formula, with tied rates sharing their middle rank.
WITH ranked AS (
    SELECT year(issue_date)::INTEGER AS issue_year, is_default,
        (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS middle_rank,
        count(*) FILTER (is_default) OVER by_rate / nullif(count(*) FILTER (is_default) OVER vintage, 0)
            - count(*) FILTER (NOT is_default) OVER by_rate / nullif(count(*) FILTER (NOT is_default) OVER vintage, 0)
            AS gap
    FROM ${extract_loans}
    WHERE is_resolved AND issue_date IS NOT NULL AND interest_rate IS NOT NULL
    WINDOW vintage AS (PARTITION BY year(issue_date)),
        by_rate AS (PARTITION BY year(issue_date) ORDER BY interest_rate)
)
SELECT
    issue_year, count(*) FILTER (NOT is_default) AS paid_count, count(*) FILTER (is_default) AS default_count,
    (sum(middle_rank) FILTER (is_default) - default_count * (default_count + 1) / 2)
        / nullif(paid_count * default_count, 0) AS auc,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY issue_year
