-- uses: daily_returns fcf_ratios
WITH weights AS (
    SELECT rebalance_date, ticker, market_cap / sum(market_cap) OVER (PARTITION BY rebalance_date) AS weight
    FROM fcf_ratios WHERE market_cap > 0
)
SELECT trade_date, ticker, weight, daily_return, weight * daily_return AS contribution
FROM weights JOIN daily_returns USING (ticker) WHERE date_diff('month', rebalance_date, trade_date) = 1
