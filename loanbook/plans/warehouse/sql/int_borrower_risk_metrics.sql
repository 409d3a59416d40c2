SELECT
    loan_id, grade, sub_grade, dti, revolving_utilization, credit_risk_tier, dti_bucket,
    revolving_utilization_bucket
FROM ${extract_loans}
