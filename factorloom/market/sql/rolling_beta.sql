-- uses: daily_returns
WITH paired AS (
    SELECT ticker, trade_date, daily_return AS y, avg(daily_return) OVER (PARTITION BY trade_date) AS x
    FROM daily_returns WHERE daily_return IS NOT NULL
)
SELECT ticker, trade_date, y AS daily_return, x AS market_return,
    if(count(*) OVER w = 60 AND min(x) OVER w < max(x) OVER w, regr_slope(y, x) OVER w, NULL) AS beta,
    if(beta IS NOT NULL AND min(y) OVER w < max(y) OVER w, corr(y, x) OVER w, NULL) AS correlation
FROM paired WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
