-- Every loan of the extract, classified.
WITH raw_loans AS (SELECT *, 0 AS load_no FROM loan_extract)
SELECT * FROM ${classified_loans}
