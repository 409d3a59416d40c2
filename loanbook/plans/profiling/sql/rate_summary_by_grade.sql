SELECT
    grade, count(interest_rate) AS rate_count, avg(interest_rate) AS mean_rate,
    stddev_samp(interest_rate) AS stddev_rate, min(interest_rate) AS min_rate,
    quantile_cont(interest_rate, 0.25) AS p25, quantile_cont(interest_rate, 0.5) AS p50,
    quantile_cont(interest_rate, 0.75) AS p75, max(interest_rate) AS max_rate
FROM ${extract_loans}
WHERE grade IS NOT NULL
GROUP BY grade
