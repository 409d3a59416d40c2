WITH reports AS (
    SELECT load_no, loan_hash, issue_date FROM ${loan_reports}
), seen AS (
    SELECT NULL AS load_no, loan_hash, issue_date FROM ${extract_loans} UNION ALL FROM reports
), judged AS (
    SELECT load_no, issue_date,
        (SELECT max(issue_date) FROM seen WHERE (seen.load_no >= reports.load_no) IS NOT TRUE) AS latest_stored,
        EXISTS (
            FROM seen WHERE seen.loan_hash = reports.loan_hash AND (seen.load_no >= reports.load_no) IS NOT TRUE
        ) AS is_known
    FROM reports
)
SELECT
    load_no, latest_stored, count(*) AS report_count, count(*) - count(issue_date) AS undated_count,
    count(issue_date) FILTER (latest_stored IS NULL OR issue_date > latest_stored) AS accepted_count,
    count(*) FILTER (issue_date <= latest_stored AND is_known) AS restated_count,
    count(*) FILTER (issue_date <= latest_stored AND NOT is_known) AS missed_count
FROM judged
GROUP BY load_no, latest_stored
