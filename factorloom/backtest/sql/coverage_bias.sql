-- uses: snapshot_records adjusted_prices
WITH trades AS (
    SELECT
        rebalance_date,
        (SELECT min(trade_date) FROM adjusted_prices WHERE trade_date > rebalance_date) AS entry_date,
        (SELECT min(trade_date) FROM adjusted_prices WHERE trade_date > last_day(last_day(rebalance_date) + 1))
            AS exit_date
    FROM (SELECT DISTINCT rebalance_date FROM snapshot_records)
),
quotes AS (SELECT ticker, trade_date, adjusted_close_price AS price FROM adjusted_prices WHERE price > 0),
outcomes AS (
    SELECT rebalance_date, round(sold.price / bought.price - 1, 10) AS earned,
        (is_research_signal_eligible AND isfinite(composite_score)) IS TRUE AS is_signal
    FROM snapshot_records r NATURAL JOIN trades
    LEFT JOIN quotes bought ON bought.ticker = r.ticker AND bought.trade_date = entry_date
    LEFT JOIN quotes sold ON sold.ticker = r.ticker AND sold.trade_date = exit_date
)
SELECT
    rebalance_date,
    count(*) FILTER (is_signal) AS signal_count,
    count(earned) FILTER (is_signal) AS signal_priced_count,
    avg(earned) FILTER (is_signal) AS signal_return,
    count(*) FILTER (NOT is_signal) AS excluded_count,
    count(earned) FILTER (NOT is_signal) AS excluded_priced_count,
    avg(earned) FILTER (NOT is_signal) AS excluded_return,
    signal_return - avg(earned) AS selection_effect
FROM outcomes GROUP BY rebalance_date
