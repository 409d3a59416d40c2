WITH first_build AS ${extract_loans}, staged AS (
    SELECT * FROM ${loan_reports} WHERE load_no = (SELECT max(load_no) FROM loan_loads)
), facts AS (
    SELECT loan_id, loan_amount FROM first_build
    UNION ALL
    SELECT loan_id, loan_amount FROM staged
    WHERE issue_date > (SELECT coalesce(max(issue_date), '-infinity') FROM first_build)
)
SELECT * FROM ${check_report}
