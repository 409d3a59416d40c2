-- One row per loan and reported attribute.
SELECT * FROM (
    SELECT issue_date, is_matured, is_resolved, is_default,
        grade, purpose, home_ownership, dti_bucket, revolving_utilization_bucket, employment_length_bucket
    FROM ${extract_loans}
) UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (issue_date, is_matured, is_resolved, is_default)))
)
