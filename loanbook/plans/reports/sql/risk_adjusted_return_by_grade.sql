SELECT
    grade, coalesce(sum(funded_amount), 0) AS funded_volume,
    coalesce(sum(total_received_interest), 0) AS interest_received,
    coalesce(sum(funded_amount - total_received_principal) FILTER (is_default), 0)
        - coalesce(sum(recoveries) FILTER (is_default), 0) AS net_loss,
    (interest_received - net_loss) / nullif(funded_volume, 0) AS risk_adjusted_return
FROM ${extract_loans}
WHERE is_matured
GROUP BY grade
