SELECT
    from_status, to_status, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate,
    coalesce(sum(outstanding_principal), 0) AS balance_moved
FROM ${monthly_moves}
GROUP BY from_status, to_status
