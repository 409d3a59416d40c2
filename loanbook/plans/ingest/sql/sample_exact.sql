SELECT row_no, issue_d, loan_amnt, grade, loan_status
FROM loan_extract
QUALIFY row_number() OVER (ORDER BY md5('42-' || row_no), row_no) <= ceil(count(*) OVER () / 10)
