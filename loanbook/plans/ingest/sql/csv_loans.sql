-- Each archived data record, typed.
WITH raw_loans AS (SELECT *, record_id AS row_no, 0 AS load_no, NULL AS loaded_at FROM ${scan_loan_csv})
SELECT * FROM ${typed_loans}
