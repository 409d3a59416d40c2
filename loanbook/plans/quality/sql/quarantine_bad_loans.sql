SELECT row_no, concat_ws(',',
    if(loan_status IS NULL, 'missing_status', NULL),
    if(loan_amount IS NULL, 'missing_amount', NULL),
    if(interest_rate IS NULL, 'missing_rate', NULL),
    if(loan_status IS NOT NULL AND risk_status = 'unknown', 'unknown_status', NULL),
    if(funded_amount > loan_amount, 'overfunded', NULL),
    if(interest_rate NOT BETWEEN 0 AND 40, 'rate_out_of_range', NULL)
) AS reasons
FROM ${extract_loans}
WHERE reasons <> ''
