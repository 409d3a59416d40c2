WITH rates AS (
    SELECT interest_rate FROM ${extract_loans} WHERE interest_rate IS NOT NULL
), extent AS (
    SELECT if(min(interest_rate) = max(interest_rate), 0.5, 0) AS margin,
        min(interest_rate) - margin AS low, max(interest_rate) + margin AS high
    FROM rates
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INTEGER AS bin_no, low + (bin_no - 1) * ((high - low) / 30) AS lower_edge,
        if(bin_no = 30, high, low + bin_no * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM extent)
)
SELECT bin_no, lower_edge, upper_edge, count(interest_rate) AS loan_count
FROM bins LEFT JOIN rates ON interest_rate >= lower_edge AND (interest_rate < upper_edge OR bin_no = 30)
GROUP BY ALL
