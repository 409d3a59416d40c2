SELECT
    md5(loan_id) AS credit_profile_id, loan_id, grade, sub_grade, dti_bucket, revolving_utilization_bucket,
    credit_risk_tier
FROM ${extract_loans}
