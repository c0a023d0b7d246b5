-- uses: typed_price_downloads
WITH offered AS (SELECT ticker, count(DISTINCT trade_date) AS new_dates FROM typed_price_downloads GROUP BY ticker),
kept AS (SELECT DISTINCT upper(trim(ticker, ' ')) AS ticker, trade_date FROM daily_prices),
lost AS (SELECT * FROM kept EXCEPT SELECT ticker, trade_date FROM typed_price_downloads),
counted AS (
    SELECT
        ticker, new_dates,
        (SELECT count(*) FROM kept WHERE kept.ticker = offered.ticker) AS stored_dates,
        (SELECT count(*) FROM lost WHERE lost.ticker = offered.ticker) AS lost_dates,
        (SELECT min(trade_date) FROM lost WHERE lost.ticker = offered.ticker) AS first_lost_date
    FROM offered
)
SELECT *, CASE WHEN new_dates = 0 THEN 'empty' WHEN lost_dates > 0 THEN 'truncated' ELSE 'accepted' END AS status
FROM counted
