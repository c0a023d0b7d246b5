-- uses: staged_prices
WITH days AS (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier FROM staged_prices)
SELECT
    ticker, trade_date, close_price, split_ratio, volume,
    coalesce(product(1 - dividend / earlier) FILTER (dividend > 0 AND earlier > dividend) OVER later, 1)
        AS dividend_adjustment_factor,
    close_price * dividend_adjustment_factor AS adjusted_close_price,
    close_price * coalesce(product(split_ratio) FILTER (split_ratio > 0) OVER later, 1) AS nominal_close_price
FROM days
WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
