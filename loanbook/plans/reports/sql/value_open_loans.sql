WITH RECURSIVE loans AS ${extract_loans}, chances AS (
    SELECT grade, life, sum(count(*)) OVER (PARTITION BY grade ORDER BY life DESC) AS at_risk,
        count(*) FILTER (is_default) / at_risk AS defaults,
        count(*) FILTER (is_fully_paid AND term_months > life) / at_risk AS prepays
    FROM loans WHERE issue_date IS NOT NULL GROUP BY grade, life
), months AS (
    SELECT row_no, loans.grade, life, installment, interest_rate / 1200 AS rate, loss_given_default AS severity,
        0 AS month_no, outstanding_principal AS balance, 1::DOUBLE AS running, 0::DOUBLE AS loss, 0::DOUBLE AS receipts
    FROM loans JOIN ${loss_provision_by_grade} AS grades ON loans.grade IS NOT DISTINCT FROM grades.grade
    WHERE is_open AND installment > 0 AND interest_rate BETWEEN 0 AND 40
    UNION ALL
    SELECT row_no, grade, life, installment, rate, severity, month_no + 1, balance + balance * rate - payment,
        running * (1 - d - p), running * d * balance * severity,
        running * (d * balance * (1 - severity) + p * balance + (1 - d - p) * payment)
    FROM (
        SELECT months.*, coalesce(defaults, 0) AS d, coalesce(prepays, 0) AS p,
            least(installment, balance + balance * rate) AS payment
        FROM months LEFT JOIN chances
            ON months.grade IS NOT DISTINCT FROM chances.grade AND chances.life = months.life + month_no
        WHERE month_no < 60
    )
)
SELECT
    row_no, arg_min(balance, month_no) AS exposure,
    sum(loss) FILTER (month_no <= 12) AS expected_loss_12m, sum(loss) AS expected_loss,
    sum((receipts + if(month_no = 60, running * balance, 0)) / pow(1.005, month_no)) AS present_value
FROM months
GROUP BY row_no
