WITH grades AS (
    SELECT grade,
        avg(is_default::INTEGER) FILTER (is_matured) AS default_probability,
        coalesce(sum(funded_amount - total_received_principal) FILTER (is_matured AND is_default), 0) AS gross_loss,
        coalesce(sum(recoveries) FILTER (is_matured AND is_default), 0) AS recovered,
        coalesce(sum(outstanding_principal), 0) AS exposure
    FROM ${extract_loans}
    GROUP BY grade
)
SELECT
    grade, default_probability, if(gross_loss = 0, 0, (gross_loss - recovered) / gross_loss) AS loss_given_default,
    exposure, default_probability * loss_given_default * exposure AS provision
FROM grades
