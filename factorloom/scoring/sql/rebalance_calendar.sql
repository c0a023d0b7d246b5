-- uses: staged_prices
SELECT date_trunc('month', trade_date)::DATE AS price_month, max(trade_date) AS rebalance_date
FROM staged_prices WHERE trade_date < DATE '2025-03-01' GROUP BY price_month
