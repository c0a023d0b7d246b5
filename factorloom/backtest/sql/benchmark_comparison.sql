-- uses: quintile_returns quintile_turnover_costs
WITH benchmark AS (SELECT rebalance_date, gross_return FROM quintile_returns WHERE portfolio = 'ALL'),
periods AS (SELECT *, net_return - gross_return AS excess FROM quintile_turnover_costs NATURAL JOIN benchmark)
SELECT
    quintile, cost_bps, count(excess) AS period_count,
    12 * avg(excess) AS annual_excess_return,
    sqrt(12 * var_samp(excess)) AS tracking_error,
    if(tracking_error >= 1e-12, annual_excess_return / tracking_error, NULL) AS information_ratio,
    100 * avg((excess > 1e-12)::INT) AS winning_periods_pct
FROM periods GROUP BY quintile, cost_bps
