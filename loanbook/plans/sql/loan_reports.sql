-- Every report of the loads once, classified.
WITH raw_loans AS (SELECT DISTINCT *, report_id AS row_no, reported_at AS loaded_at FROM loan_loads)
SELECT *, row_no AS report_id, loaded_at AS reported_at FROM ${classified_loans}
