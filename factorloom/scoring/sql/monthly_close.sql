-- uses: adjusted_prices
SELECT DISTINCT ON (ticker, price_month)
    ticker, date_trunc('month', trade_date)::DATE AS price_month,
    trade_date AS last_trade_date, adjusted_close_price AS month_close
FROM adjusted_prices ORDER BY ticker, price_month, trade_date DESC
