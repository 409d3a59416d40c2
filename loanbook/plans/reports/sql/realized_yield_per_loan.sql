-- Bisection on the log of the monthly growth, discounting every payment on its own.
WITH RECURSIVE flows AS (
    SELECT row_no, life AS months_paid, funded_amount, installment,
        total_payment - (life - 1) * installment AS remainder
    FROM ${extract_loans}
    WHERE is_resolved AND life BETWEEN 1 AND 120 AND funded_amount > 0 AND installment > 0 AND remainder > 0.005
), search (row_no, guess, width) AS (
    SELECT row_no, 0::DOUBLE, 16::DOUBLE FROM flows
    UNION ALL
    SELECT row_no, guess + width * if(
        list_sum(list_transform(
            range(1, months_paid + 1),
            lambda month_no: if(month_no = months_paid, remainder, installment) * exp(least(-month_no * guess, 600))
        )) > funded_amount, 1, -1
    ), width / 2
    FROM search JOIN flows USING (row_no)
    WHERE width > 1e-14
)
SELECT row_no, months_paid, exp(12 * arg_min(guess, width)) AS yearly_growth
FROM search JOIN flows USING (row_no)
GROUP BY row_no, months_paid
