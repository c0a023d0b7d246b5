WITH cleaned AS (
    SELECT
        upper(trim(ticker, ' ')) AS ticker, trade_date,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        close_price,
        if(isfinite(vendor_adj_close), vendor_adj_close, NULL) AS vendor_adj_close,
        volume,
        if(isfinite(dividend), dividend, NULL) AS dividend,
        if(isfinite(split_ratio), split_ratio, NULL) AS split_ratio
    FROM daily_prices WHERE isfinite(close_price) AND volume >= 0
)
SELECT DISTINCT ON (ticker, trade_date) * FROM cleaned
ORDER BY ticker, trade_date, volume DESC, close_price DESC, dividend DESC, split_ratio DESC,
    vendor_adj_close DESC, open_price DESC, high_price DESC, low_price DESC
