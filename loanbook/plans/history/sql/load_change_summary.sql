WITH versions AS (
    SELECT loan_hash, load_no, dense_rank() OVER (ORDER BY load_no) AS step, loan_status, [
        raw.member_id, raw.loan_amnt, raw.funded_amnt, raw.funded_amnt_inv, raw.installment, raw.term,
        raw.int_rate, raw.grade, raw.sub_grade, raw.purpose, raw.title, raw.emp_title, raw.emp_length,
        raw.home_ownership, raw.annual_inc, raw.verification_status, raw.addr_state, raw.zip_code, raw.dti,
        raw.delinq_2yrs, raw.earliest_cr_line, raw.inq_last_6mths, raw.open_acc, raw.pub_rec,
        raw.pub_rec_bankruptcies, raw.revol_bal, raw.revol_util, raw.total_acc, raw.loan_status,
        raw.application_type, raw.issue_d, raw.out_prncp, raw.total_pymnt, raw.total_rec_prncp,
        raw.total_rec_int, raw.total_rec_late_fee, raw.recoveries, raw.last_pymnt_d, raw.last_pymnt_amnt
    ] AS content
    FROM ${loan_reports}
    QUALIFY row_number() OVER (PARTITION BY loan_hash, load_no ORDER BY reported_at DESC, report_id DESC) = 1
), compared AS (
    SELECT coalesce(later.step, earlier.step + 1) AS step,
        count(*) FILTER (earlier.step IS NULL) AS added_count,
        count(*) FILTER (later.step IS NULL) AS gone_count,
        count(later.step + earlier.step) FILTER (later.content IS DISTINCT FROM earlier.content) AS changed_count,
        count(*) FILTER (later.content IS NOT DISTINCT FROM earlier.content) AS unchanged_count,
        count(later.step + earlier.step) FILTER (later.loan_status IS DISTINCT FROM earlier.loan_status)
            AS status_changed_count
    FROM versions AS later
    FULL JOIN versions AS earlier ON earlier.loan_hash = later.loan_hash AND earlier.step + 1 = later.step
    GROUP BY 1
)
SELECT load_no, compared.* EXCLUDE (step)
FROM (SELECT DISTINCT step, load_no FROM versions) JOIN compared USING (step)
