-- uses: adjusted_prices
WITH compared AS (
    SELECT ticker, trade_date, unnest(['not_positive', 'vendor_mismatch']) AS problem,
        adjusted_close_price, vendor_adj_close,
        abs(adjusted_close_price - vendor_adj_close) / nullif(vendor_adj_close, 0) AS relative_diff
    FROM adjusted_prices JOIN staged_prices USING (ticker, trade_date)
)
SELECT * FROM compared WHERE if(problem = 'not_positive', adjusted_close_price <= 0, relative_diff > 0.005)
