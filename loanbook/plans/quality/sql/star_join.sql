SELECT f.loan_id, f.loan_amount, b.borrower_id, b.addr_state, c.credit_profile_id, c.grade, p.product_id, p.purpose
FROM legacy_facts AS f
LEFT JOIN legacy_borrowers AS b ON b.loan_id = f.loan_id
LEFT JOIN legacy_credit_profiles AS c ON c.loan_id = f.loan_id
LEFT JOIN legacy_products AS p ON p.loan_id = f.loan_id
