SELECT loan_hash, report_id, reported_at, risk_status, outstanding_principal, total_payment
FROM ${latest_reports}
