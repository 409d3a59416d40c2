-- Every text cell of the extract.
SELECT row_no, column_name, cell
FROM loan_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))
