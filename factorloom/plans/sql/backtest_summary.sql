-- uses: quintile_equity_curves
WITH periods AS (
    SELECT c.*, one_way_turnover, status
    FROM quintile_equity_curves c
    JOIN quintile_turnover_costs USING (rebalance_date, quintile, cost_bps)
    JOIN quintile_returns r ON r.rebalance_date = c.rebalance_date AND portfolio = 'Q' || c.quintile
)
SELECT
    quintile, cost_bps, count(net_return) AS period_count, count(*) FILTER (status = 'partial') AS partial_count,
    product(1 + net_return) - 1 AS total_return,
    CASE WHEN total_return > -1 THEN (1 + total_return) ** (12 / period_count) - 1 END AS annual_return,
    stddev_samp(net_return) * sqrt(12) AS annual_volatility,
    CASE WHEN annual_volatility >= 1e-12 THEN 12 * avg(net_return) / annual_volatility END AS sharpe,
    min(drawdown) AS max_drawdown, avg(one_way_turnover) AS mean_turnover
FROM (SELECT DISTINCT quintile, cost_bps FROM quintile_turnover_costs) LEFT JOIN periods USING (quintile, cost_bps)
GROUP BY 1, 2
