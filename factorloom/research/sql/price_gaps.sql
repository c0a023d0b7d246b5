-- uses: rebalance_grid
SELECT
    ticker, count(*) AS missing_rebalances, min(day) AS first_missing, max(day) AS last_missing,
    row_number() OVER (ORDER BY count(*) DESC, ticker) AS report_order
FROM (SELECT ticker, rebalance_date AS day FROM rebalance_grid EXCEPT SELECT ticker, trade_date FROM staged_prices)
GROUP BY ticker
