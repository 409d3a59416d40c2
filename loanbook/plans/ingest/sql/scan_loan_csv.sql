SELECT
    record_id, file_name, len(fields) <> 40 AS is_ragged,
    fields[1] AS member_id, fields[2] AS loan_amnt, fields[3] AS funded_amnt, fields[4] AS funded_amnt_inv,
    fields[5] AS installment, fields[6] AS term, fields[7] AS int_rate, fields[8] AS grade,
    fields[9] AS sub_grade, fields[10] AS purpose, fields[11] AS title, fields[12] AS emp_title,
    fields[13] AS emp_length, fields[14] AS home_ownership, fields[15] AS annual_inc,
    fields[16] AS verification_status, fields[17] AS addr_state, fields[18] AS zip_code, fields[19] AS dti,
    fields[20] AS delinq_2yrs, fields[21] AS earliest_cr_line, fields[22] AS inq_last_6mths,
    fields[23] AS open_acc, fields[24] AS pub_rec, fields[25] AS pub_rec_bankruptcies,
    fields[26] AS revol_bal, fields[27] AS revol_util, fields[28] AS total_acc, fields[29] AS loan_status,
    fields[30] AS application_type, fields[31] AS issue_d, fields[32] AS out_prncp,
    fields[33] AS total_pymnt, fields[34] AS total_rec_prncp, fields[35] AS total_rec_int,
    fields[36] AS total_rec_late_fee, fields[37] AS recoveries, fields[38] AS last_pymnt_d,
    fields[39] AS last_pymnt_amnt, fields[40] AS loan_note
FROM ${csv_fields}
