WITH book AS (
    SELECT loan_hash, count(*) AS book_loans, coalesce(sum(outstanding_principal), 0) AS book_exposure
    FROM ${extract_loans}
    GROUP BY loan_hash
    HAVING NOT bool_or(is_default)
)
SELECT loan_hash, report_id, reported_at, book_loans, book_exposure
FROM ${loan_reports} JOIN book USING (loan_hash)
WHERE is_default
QUALIFY row_number() OVER (PARTITION BY loan_hash ORDER BY reported_at, report_id) = 1
