WITH RECURSIVE open_loans AS (
    SELECT grade, installment, interest_rate / 1200 AS rate, outstanding_principal
    FROM ${extract_loans}
    WHERE is_open AND installment > 0 AND interest_rate BETWEEN 0 AND 40
), schedule (grade, installment, rate, month_no, interest, principal, balance) AS (
    SELECT grade, installment, rate, 0, 0::DOUBLE, 0::DOUBLE, outstanding_principal FROM open_loans
    UNION ALL
    SELECT grade, installment, rate, month_no + 1, balance * rate,
        least(installment - balance * rate, balance), balance - least(installment - balance * rate, balance)
    FROM schedule
    WHERE month_no < 60
)
SELECT grade, month_no, sum(interest) AS interest_due, sum(principal) AS principal_due, sum(balance) AS closing_balance
FROM schedule
WHERE month_no > 0
GROUP BY grade, month_no
