SELECT * FROM (
    SELECT
        loan_id,
        (SELECT count(*) FROM legacy_facts WHERE loan_id = joined.loan_id) AS fact_rows,
        (SELECT count(*) FROM legacy_borrowers WHERE loan_id = joined.loan_id) AS borrower_rows,
        (SELECT count(*) FROM legacy_credit_profiles WHERE loan_id = joined.loan_id) AS profile_rows,
        (SELECT count(*) FROM legacy_products WHERE loan_id = joined.loan_id) AS product_rows,
        joined_rows
    FROM (SELECT loan_id, count(*) AS joined_rows FROM ${star_join} GROUP BY loan_id) AS joined
)
WHERE loan_id IS NOT NULL AND joined_rows > fact_rows
