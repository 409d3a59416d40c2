-- The min-max form of isotonic regression, over all spans of neighbouring sub-grades.
WITH steps AS (
    SELECT sub_grade, count(*) AS loan_count, count(*) FILTER (is_default) AS default_count
    FROM ${extract_loans}
    WHERE is_matured AND regexp_full_match(sub_grade, '[A-G][1-5]')
    GROUP BY sub_grade
), spans AS (
    SELECT opening.sub_grade AS first_step, closing.sub_grade AS last_step,
        sum(closing.default_count) OVER span / sum(closing.loan_count) OVER span AS rate
    FROM steps AS opening JOIN steps AS closing ON closing.sub_grade >= opening.sub_grade
    WINDOW span AS (PARTITION BY opening.sub_grade ORDER BY closing.sub_grade)
), floors AS (
    SELECT last_step AS sub_grade, min(rate) OVER (PARTITION BY first_step ORDER BY last_step DESC) AS rate
    FROM spans
)
SELECT sub_grade, loan_count, default_count / loan_count AS observed_rate, max(rate) AS smoothed_rate
FROM steps JOIN floors USING (sub_grade)
GROUP BY ALL
