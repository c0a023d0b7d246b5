-- uses: rebalance_grid monthly_close
SELECT
    rebalance_date, ticker, sector,
    max(month_close) FILTER (date_diff('month', price_month, rebalance_date) = 1) AS price_t_minus_1,
    max(month_close) FILTER (date_diff('month', price_month, rebalance_date) = 12) AS price_t_minus_12,
    price_t_minus_1 / nullif(price_t_minus_12, 0) - 1 AS momentum_raw
FROM rebalance_grid LEFT JOIN monthly_close USING (ticker) GROUP BY 1, 2, 3
