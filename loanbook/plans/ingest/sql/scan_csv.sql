SELECT * EXCLUDE (record_id, file_name, is_ragged) FROM ${scan_loan_csv}
