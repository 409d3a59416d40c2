SELECT DISTINCT raw.emp_length, employment_length_years AS years, employment_length_bucket AS bucket
FROM ${extract_loans}
