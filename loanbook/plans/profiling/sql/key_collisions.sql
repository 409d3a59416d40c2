SELECT
    coalesce(sum(size), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (size > 1) AS repeated_keys, coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS colliding_rows,
    coalesce(max(size), 0) AS largest_group
FROM (SELECT count(*) AS size FROM ${extract_loans} GROUP BY loan_hash)
