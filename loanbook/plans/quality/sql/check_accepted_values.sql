SELECT loan_status AS value_field, count(*) AS n_records
FROM ${extract_loans}
WHERE risk_status = 'unknown' AND loan_status IS NOT NULL
GROUP BY loan_status
