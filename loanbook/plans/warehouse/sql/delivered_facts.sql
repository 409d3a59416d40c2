-- The fact rows of the extract and of every load.
SELECT * FROM (WITH loans AS ${extract_loans} SELECT * FROM ${fact_rows})
UNION ALL
SELECT * FROM (WITH loans AS ${loan_reports} SELECT * FROM ${fact_rows})
