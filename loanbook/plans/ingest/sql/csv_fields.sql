-- Each archived data record with the list of its unquoted fields.
SELECT record_id, file_name, list_transform(
    regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
) AS fields
FROM loan_csv
WHERE record_no <> 0 AND record_text <> ''
