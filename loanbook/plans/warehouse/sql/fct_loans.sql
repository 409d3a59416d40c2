WITH loans AS ${extract_loans}
SELECT * EXCLUDE (load_no) FROM ${fact_rows}
