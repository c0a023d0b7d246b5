-- uses: snapshot_records adjusted_prices
WITH signals AS (
    SELECT rebalance_date, ticker,
        if(count(*) OVER peers >= 5, ntile(5) OVER (peers ORDER BY composite_score, ticker), NULL)::INT AS quintile
    FROM snapshot_records WHERE is_research_signal_eligible AND isfinite(composite_score)
    WINDOW peers AS (PARTITION BY rebalance_date)
),
trades AS (
    SELECT *,
        (SELECT min(trade_date) FROM adjusted_prices WHERE trade_date > rebalance_date) AS entry_date,
        (
            SELECT min(trade_date) FROM adjusted_prices
            WHERE trade_date > last_day(rebalance_date + to_months(horizon_months))
        ) AS exit_date
    FROM (SELECT DISTINCT rebalance_date, unnest([1, 3, 6, 12]) AS horizon_months FROM signals)
),
quotes AS (SELECT ticker, trade_date, adjusted_close_price FROM adjusted_prices WHERE adjusted_close_price > 0)
SELECT
    rebalance_date, ticker, horizon_months, quintile, entry_date, exit_date, entry_price, exit_price,
    CASE WHEN exit_date IS NULL THEN 'pending' WHEN entry_price IS NULL THEN 'missing_entry'
        WHEN exit_price IS NULL THEN 'missing_exit' ELSE 'complete' END AS status,
    round(exit_price / entry_price - 1, 10) AS forward_return
FROM signals NATURAL JOIN trades
NATURAL LEFT JOIN quotes a(ticker, entry_date, entry_price)
NATURAL LEFT JOIN quotes b(ticker, exit_date, exit_price)
