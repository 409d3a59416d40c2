SELECT * FROM (
    SELECT 'borrower_id' AS column_name, borrower_id AS from_field, loan_id
    FROM legacy_facts ANTI JOIN legacy_borrowers USING (borrower_id)
    UNION ALL
    SELECT 'credit_profile_id', credit_profile_id, loan_id
    FROM legacy_facts ANTI JOIN legacy_credit_profiles USING (credit_profile_id)
    UNION ALL
    SELECT 'product_id', product_id, loan_id
    FROM legacy_facts ANTI JOIN legacy_products USING (product_id)
)
WHERE from_field IS NOT NULL
