SELECT * FROM ${delivered_facts}
QUALIFY load_no = max(load_no) OVER (PARTITION BY loan_id)
