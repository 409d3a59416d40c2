WITH facts AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY issue_date NULLS FIRST, loan_amount NULLS FIRST) AS no
    FROM legacy_facts
), borrowers AS (
    SELECT loan_id, count(*) AS n,
        if(count(DISTINCT addr_state) = 1, min(addr_state), NULL) AS addr_state,
        if(count(DISTINCT annual_income) = 1, min(annual_income), NULL) AS annual_income
    FROM legacy_borrowers GROUP BY loan_id
), profiles AS (
    SELECT loan_id, count(*) AS n, if(count(DISTINCT grade) = 1, min(grade), NULL) AS grade
    FROM legacy_credit_profiles GROUP BY loan_id
), products AS (
    SELECT loan_id, count(*) AS n,
        if(count(DISTINCT term_months) = 1, min(term_months), NULL) AS term_months,
        if(count(DISTINCT purpose) = 1, min(purpose), NULL) AS purpose
    FROM legacy_products GROUP BY loan_id
)
SELECT
    md5(coalesce(facts.loan_id, '_dbt_utils_surrogate_key_null_') || '-' || no) AS loan_id,
    facts.loan_id AS legacy_loan_id, issue_date, loan_amount,
    coalesce(borrowers.n, 0) AS borrower_rows, coalesce(profiles.n, 0) AS profile_rows,
    coalesce(products.n, 0) AS product_rows, addr_state, annual_income, grade, term_months, purpose
FROM facts
LEFT JOIN borrowers USING (loan_id) LEFT JOIN profiles USING (loan_id) LEFT JOIN products USING (loan_id)
