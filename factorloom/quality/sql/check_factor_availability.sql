-- uses: snapshot_records
WITH ages AS (
    SELECT
        rebalance_date, ticker,
        unnest(['fcf', 'shares', 'sbc', 'growth', 'quarter']) || '_age_days' AS age_column,
        unnest([fcf_age_days, shares_age_days, sbc_age_days, growth_age_days, quarter_age_days]) AS age_days,
        unnest([550, 400, 550, 550, 200]) AS oldest,
        unnest([fcf_status, fcf_status, sbc_status, growth_status, quality_status]) AS status
    FROM snapshot_records
)
SELECT * EXCLUDE (oldest, status),
    CASE WHEN age_days IS NULL THEN 'unknown_age' WHEN age_days < 0 THEN 'look_ahead' ELSE 'stale' END AS problem
FROM ages WHERE coalesce(age_days NOT BETWEEN 0 AND oldest, status = 'available')
