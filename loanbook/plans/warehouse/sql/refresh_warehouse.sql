WITH raw_loans AS (
    SELECT * EXCLUDE (issue_date), 0 AS load_no, 0 AS row_no, _loaded_at AS loaded_at FROM ${load_raw_loans}
), staged AS ${classified_loans}, facts AS (SELECT * FROM staged)
SELECT * FROM ${check_report}
