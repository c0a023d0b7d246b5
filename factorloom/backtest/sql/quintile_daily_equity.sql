-- uses: adjusted_prices quintile_positions quintile_turnover_costs quintile_equity_curves
WITH closes AS (FROM adjusted_prices WHERE adjusted_close_price > 0),
priced AS (FROM quintile_positions WHERE forward_return IS NOT NULL),
days AS (
    SELECT DISTINCT p.rebalance_date, p.quintile, c.trade_date
    FROM priced p JOIN closes c ON c.ticker = p.ticker AND c.trade_date > p.entry_date AND c.trade_date <= p.exit_date
),
worth AS (
    SELECT h.rebalance_date, h.quintile, h.trade_date, avg(c.adjusted_close_price / h.entry_price) AS worth
    FROM (FROM days JOIN priced USING (rebalance_date, quintile)) h
    ASOF JOIN closes c ON c.ticker = h.ticker AND c.trade_date <= h.trade_date
    GROUP BY ALL
),
openings AS (
    SELECT rebalance_date, quintile, cost_bps, cost_return,
        lag(equity, 1, 1) OVER (PARTITION BY quintile, cost_bps ORDER BY rebalance_date) AS opening
    FROM quintile_equity_curves JOIN quintile_turnover_costs USING (rebalance_date, quintile, cost_bps)
),
curves AS (
    SELECT rebalance_date, trade_date, quintile, cost_bps, opening * (worth - cost_return) AS equity
    FROM worth JOIN openings USING (rebalance_date, quintile)
)
SELECT *, equity / greatest(1, max(equity) OVER so_far) - 1 AS drawdown
FROM curves
WINDOW so_far AS (PARTITION BY quintile, cost_bps ORDER BY rebalance_date, trade_date)
