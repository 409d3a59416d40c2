-- The relation raw_loans keyed, typed and classified.
WITH statuses (loan_status, known_status) AS (
    -- The status labels of the loan file, and the risk status that each stands for.
    VALUES ('Fully Paid', 'paid'),
        ('Does not meet the credit policy. Status:Fully Paid', 'paid'),
        ('Charged Off', 'default'),
        ('Does not meet the credit policy. Status:Charged Off', 'default'),
        ('Late (16-30 days)', 'late'),
        ('Late (31-120 days)', 'late'),
        ('In Grace Period', 'grace_period'),
        ('Current', 'current')
), labelled AS (
    SELECT *,
        coalesce(known_status, 'unknown') AS risk_status,
        try_cast(regexp_extract(employment_length_raw, '[0-9]+') AS INTEGER) AS stated_years
    FROM ${typed_loans} LEFT JOIN statuses USING (loan_status)
)
SELECT *,
    risk_status = 'paid' AS is_fully_paid,
    risk_status = 'default' AS is_default,
    risk_status = 'late' AS is_late,
    risk_status = 'grace_period' AS is_in_grace_period,
    risk_status = 'current' AS is_current,
    risk_status IN ('paid', 'default') AS is_resolved,
    risk_status IN ('current', 'grace_period', 'late') AND outstanding_principal > 0 AS is_open,
    issue_date <= max(issue_date) OVER () - INTERVAL 60 MONTH AS is_matured,
    greatest(coalesce(date_diff('month', issue_date, last_payment_date), 0), 0)::INTEGER AS life,
    if(employment_length_raw = '< 1 year', 0, stated_years) AS employment_length_years,
    coalesce(
        MAP {'n/a': 'unknown', '< 1 year': '0-1 years', '10+ years': '10+ years'}[employment_length_raw],
        if(stated_years <= 3, '1-3 years', if(stated_years <= 6, '4-6 years', '7-9 years'))
    ) AS employment_length_bucket,
    coalesce(MAP {
        'A': 'low_risk', 'B': 'low_risk', 'C': 'moderate_risk', 'D': 'moderate_risk',
        'E': 'high_risk', 'F': 'high_risk', 'G': 'high_risk'
    }[grade], 'unknown') AS credit_risk_tier,
    coalesce(
        ['low', 'moderate', 'high', 'very_high'][1 + (dti >= 15)::INT + (dti >= 30)::INT + (dti >= 40)::INT],
        'unknown'
    ) AS dti_bucket,
    coalesce(
        ['low', 'moderate', 'high'][1 + (revolving_utilization >= 30)::INT + (revolving_utilization >= 60)::INT],
        'unknown'
    ) AS revolving_utilization_bucket
FROM labelled
