-- uses: forward_returns snapshot_scores
WITH ranked AS (
    -- The rank from below less the rank from above is the average rank, shifted and doubled.
    SELECT rebalance_date, horizon_months, score_name, score + forward_return IS NOT NULL AS observed,
        rank() OVER (peers ORDER BY score) - rank() OVER (peers ORDER BY score DESC) AS x,
        rank() OVER (peers ORDER BY forward_return) - rank() OVER (peers ORDER BY forward_return DESC) AS y
    FROM forward_returns NATURAL JOIN snapshot_scores
    WINDOW peers AS (PARTITION BY rebalance_date, horizon_months, score_name, score + forward_return IS NULL)
)
SELECT
    rebalance_date, horizon_months, score_name,
    count(*) FILTER (observed) AS observation_count, count(*) FILTER (NOT observed) AS excluded_count,
    if(observation_count >= 3, nullif(corr(x, y) FILTER (observed), 'NaN'), NULL) AS ic
FROM ranked GROUP BY 1, 2, 3
