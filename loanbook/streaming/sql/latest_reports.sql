-- Each loan's latest report.
SELECT * FROM ${loan_reports}
QUALIFY row_number() OVER (PARTITION BY loan_hash ORDER BY reported_at DESC, report_id DESC) = 1
