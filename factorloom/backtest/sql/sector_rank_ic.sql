-- uses: forward_returns
WITH ranked AS (
    SELECT rebalance_date, sector_label, forward_return IS NOT NULL AS observed,
        rank() OVER (peers ORDER BY composite_score) - rank() OVER (peers ORDER BY composite_score DESC) AS x,
        rank() OVER (peers ORDER BY forward_return) - rank() OVER (peers ORDER BY forward_return DESC) AS y
    FROM forward_returns NATURAL JOIN snapshot_records WHERE horizon_months = 1
    WINDOW peers AS (PARTITION BY rebalance_date, sector_label, forward_return IS NULL)
)
SELECT
    rebalance_date, sector_label,
    count(*) FILTER (observed) AS observation_count, count(*) FILTER (NOT observed) AS excluded_count,
    if(observation_count >= 3, nullif(corr(x, y) FILTER (observed), 'NaN'), NULL) AS ic
FROM ranked GROUP BY 1, 2
