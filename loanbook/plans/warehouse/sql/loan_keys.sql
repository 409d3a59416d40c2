SELECT row_no, loan_hash, collision_rank, loan_id FROM ${extract_loans}
