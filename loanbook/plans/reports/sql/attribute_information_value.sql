WITH counts AS (
    SELECT attribute, attribute_value,
        count(*) FILTER (NOT is_default) AS paid_count, count(*) FILTER (is_default) AS default_count
    FROM ${attribute_values}
    WHERE is_matured AND is_resolved
    GROUP BY attribute, attribute_value
), shares AS (
    SELECT *,
        nullif(paid_count, 0) / sum(paid_count) OVER (PARTITION BY attribute) AS paid,
        nullif(default_count, 0) / sum(default_count) OVER (PARTITION BY attribute) AS defaulted
    FROM counts
)
SELECT
    attribute, attribute_value, paid_count, default_count, ln(paid / defaulted) AS weight_of_evidence,
    coalesce(sum((paid - defaulted) * ln(paid / defaulted)) OVER (PARTITION BY attribute), 0) AS information_value
FROM shares
