-- uses: staged_prices
SELECT ticker, date_trunc('month', trade_date)::DATE AS price_month, max(trade_date) AS last_trade_date,
    last(close_price ORDER BY trade_date) AS month_close, count(*) AS trading_days
FROM staged_prices GROUP BY 1, 2
