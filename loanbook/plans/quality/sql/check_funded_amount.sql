SELECT loan_id, loan_amount, funded_amount FROM ${extract_loans} WHERE funded_amount > loan_amount
