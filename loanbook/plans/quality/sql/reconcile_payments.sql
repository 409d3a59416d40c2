SELECT
    row_no, total_payment,
    total_received_principal + total_received_interest + total_received_late_fee + recoveries AS component_sum,
    total_payment - component_sum AS difference
FROM ${extract_loans}
WHERE abs(difference) > 0.005
