SELECT loan_id, interest_rate FROM ${extract_loans} WHERE interest_rate NOT BETWEEN 0 AND 40
