WITH staged AS ${extract_loans}, facts AS (SELECT * FROM staged)
SELECT * FROM ${check_report}
