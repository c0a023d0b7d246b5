-- uses: quintile_turnover_costs
WITH curves AS (
    SELECT rebalance_date, quintile, cost_bps, net_return,
        product(1 + net_return) OVER (PARTITION BY quintile, cost_bps ORDER BY rebalance_date) AS equity
    FROM quintile_turnover_costs WHERE net_return IS NOT NULL
)
SELECT *,
    equity / greatest(1, max(equity) OVER (PARTITION BY quintile, cost_bps ORDER BY rebalance_date)) - 1 AS drawdown
FROM curves
