WITH texts AS (
    SELECT * FROM (SELECT row_no AS line, COLUMNS(*)::VARCHAR FROM loan_extract)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
), cells AS (
    SELECT *, replace(cell, '%', '') AS bare, CASE
        WHEN regexp_full_match(bare, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(bare AS DOUBLE))
        THEN try_cast(bare AS DOUBLE)
    END AS number, count(cell) OVER (PARTITION BY column_name, cell) AS occurrences
    FROM texts
), known AS (
    SELECT column_name FROM (DESCRIBE loan_extract)
), counted AS (
    SELECT rule_id, rule_kind, checked_column, CASE
        WHEN checked_column NOT IN (FROM known) THEN NULL
        WHEN rule_kind = 'not_null' THEN count(own.line) - count(own.cell)
        WHEN rule_kind = 'unique' THEN count(DISTINCT own.cell) FILTER (own.occurrences > 1)
        WHEN rule_kind = 'accepted_values'
            THEN count(DISTINCT own.cell) FILTER (list_contains(accepted, own.cell) IS NOT TRUE)
        WHEN rule_kind = 'range' THEN count(*) FILTER (own.number < min_value OR own.number > max_value)
        WHEN rule_kind = 'not_greater' AND other_column IN (FROM known)
            THEN count(*) FILTER (own.number > other.number)
    END AS failures
    FROM quality_rules
    LEFT JOIN cells AS own ON own.column_name = checked_column
    LEFT JOIN cells AS other ON other.column_name = other_column AND other.line = own.line
    GROUP BY rule_id, rule_kind, checked_column, other_column
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status
FROM counted
