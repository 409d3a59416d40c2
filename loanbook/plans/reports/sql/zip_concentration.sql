WITH areas AS (
    SELECT zip_code, count(*) AS open_loans, round(sum(outstanding_principal), 2) AS exposure
    FROM ${extract_loans}
    WHERE is_open
    GROUP BY zip_code
)
SELECT *,
    (row_number() OVER ranking)::INTEGER AS exposure_rank,
    exposure / nullif(sum(exposure) OVER (), 0) AS exposure_share,
    sum(exposure) OVER ranking / nullif(sum(exposure) OVER (), 0) AS cumulative_share
FROM areas
WINDOW ranking AS (ORDER BY exposure DESC, zip_code NULLS FIRST)
