-- uses: shares_asof yearly_statements adjusted_prices
WITH cash_flows AS (
    SELECT DISTINCT ON (rebalance_date, ticker) rebalance_date, ticker, period_start, period_end, metric_value AS ocf
    FROM known_facts
    WHERE kind = 'year' AND metric_tag = 'NetCashProvidedByUsedInOperatingActivities' AND age BETWEEN 0 AND 550
    ORDER BY age, available_date DESC, period_start DESC
),
quotes AS (SELECT ticker, trade_date AS rebalance_date, nominal_close_price AS price FROM adjusted_prices)
SELECT
    rebalance_date, ticker, sector, ocf, capex, period_start, period_end, ocf - abs(capex) AS free_cash_flow, price,
    if(price > 0 AND issuer_ticker_count = 1, price * shares_outstanding, NULL) AS market_cap,
    free_cash_flow / nullif(market_cap, 0) AS fcf_yield_raw
FROM rebalance_grid NATURAL JOIN shares_asof
NATURAL LEFT JOIN quotes NATURAL LEFT JOIN cash_flows NATURAL LEFT JOIN yearly_statements
