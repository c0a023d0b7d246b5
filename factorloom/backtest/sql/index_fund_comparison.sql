-- uses: quintile_turnover_costs
WITH bars AS (
    SELECT DISTINCT ON (trade_date) trade_date, close_price, if(isfinite(dividend), dividend, NULL) AS paid
    FROM fund_prices WHERE upper(trim(ticker, ' ')) = 'IDXFUND' AND isfinite(close_price) AND volume >= 0
    ORDER BY volume DESC, close_price DESC, paid DESC NULLS LAST
),
payouts AS (
    SELECT *, lag(close_price) OVER (ORDER BY trade_date) AS before FROM bars QUALIFY 0 < paid AND paid < before
),
benchmark AS (
    SELECT rebalance_date, round(b.close_price / a.close_price / (
        SELECT coalesce(product(1 - p.paid / before), 1) FROM payouts p
        WHERE p.trade_date > entry_date AND p.trade_date <= exit_date
    ) - 1, 10) AS base
    FROM (SELECT DISTINCT rebalance_date, entry_date, exit_date FROM quintile_positions)
    JOIN bars a ON a.trade_date = entry_date AND a.close_price > 0
    JOIN bars b ON b.trade_date = exit_date AND b.close_price > 0
),
periods AS (SELECT *, net_return - base AS excess FROM quintile_turnover_costs NATURAL LEFT JOIN benchmark)
SELECT
    quintile, cost_bps, count(excess) AS period_count,
    12 * avg(excess) AS annual_excess_return,
    sqrt(12 * var_samp(excess)) AS tracking_error,
    if(tracking_error >= 1e-12, annual_excess_return / tracking_error, NULL) AS information_ratio,
    100 * avg((excess > 1e-12)::INT) AS winning_periods_pct
FROM periods GROUP BY quintile, cost_bps
