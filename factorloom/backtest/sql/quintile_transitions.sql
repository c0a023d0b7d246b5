-- uses: quintile_positions
WITH dates AS (
    SELECT rebalance_date, lag(rebalance_date) OVER (ORDER BY rebalance_date) AS previous_date
    FROM (SELECT DISTINCT rebalance_date FROM quintile_positions)
),
earlier AS (
    SELECT d.rebalance_date, p.ticker, p.quintile AS previous_quintile
    FROM dates d JOIN quintile_positions p ON p.rebalance_date = d.previous_date
),
moves AS (
    SELECT rebalance_date, previous_quintile, quintile, count(*) AS ticker_count
    FROM quintile_positions FULL JOIN earlier USING (rebalance_date, ticker)
    GROUP BY ALL
)
SELECT *, 100 * ticker_count / sum(ticker_count) OVER (PARTITION BY rebalance_date, previous_quintile) AS pct_of_previous
FROM moves
