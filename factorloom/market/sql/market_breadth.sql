-- uses: adjusted_prices member_windows
WITH compared AS (
    SELECT ticker, trade_date,
        if(count(*) OVER short = 50, adjusted_close_price - avg(adjusted_close_price) OVER short, NULL) AS over_50,
        if(count(*) OVER long = 200, adjusted_close_price - avg(adjusted_close_price) OVER long, NULL) AS over_200
    FROM adjusted_prices
    WINDOW short AS (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING),
        long AS (PARTITION BY ticker ORDER BY trade_date ROWS 199 PRECEDING)
)
SELECT
    trade_date, count(*) AS member_count,
    count(over_50) AS rated_50, count(*) FILTER (over_50 > 1e-9) AS above_50,
    100 * above_50 / nullif(rated_50, 0) AS pct_above_50,
    count(over_200) AS rated_200, count(*) FILTER (over_200 > 1e-9) AS above_200,
    100 * above_200 / nullif(rated_200, 0) AS pct_above_200
FROM compared c SEMI JOIN member_windows w
    ON w.ticker = c.ticker AND trade_date >= valid_from AND trade_date < coalesce(valid_to, 'infinity')
GROUP BY 1
