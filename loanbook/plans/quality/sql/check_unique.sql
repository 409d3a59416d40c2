SELECT table_name, unique_field, count(*) AS n_records
FROM (
    SELECT 'legacy_facts' AS table_name, loan_id AS unique_field FROM legacy_facts
    UNION ALL SELECT 'legacy_borrowers', borrower_id FROM legacy_borrowers
    UNION ALL SELECT 'legacy_credit_profiles', credit_profile_id FROM legacy_credit_profiles
    UNION ALL SELECT 'legacy_products', product_id FROM legacy_products
)
GROUP BY ALL
HAVING count(unique_field) > 1
