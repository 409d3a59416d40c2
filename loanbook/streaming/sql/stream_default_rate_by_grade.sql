SELECT
    grade, count(*) AS loan_count, count(*) FILTER (is_default) AS default_count,
    count(*) FILTER (is_late) AS late_count, default_count / loan_count AS default_rate
FROM ${latest_reports}
GROUP BY grade
