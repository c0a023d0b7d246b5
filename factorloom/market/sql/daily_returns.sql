-- uses: adjusted_prices
WITH paired AS (
    SELECT ticker, trade_date, adjusted_close_price AS price,
        lag(adjusted_close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier
    FROM adjusted_prices
)
SELECT ticker, trade_date, CASE WHEN price > 0 AND earlier > 0 THEN round(price / earlier - 1, 10) END AS daily_return
FROM paired
