SELECT * FROM ${delivered_facts}
QUALIFY load_no = 0 OR issue_date > coalesce(
    max(issue_date) OVER (ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity'
)
