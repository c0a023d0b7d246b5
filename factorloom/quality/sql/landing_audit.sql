-- uses: refresh_worklist staged_prices first_reported_facts
WITH days AS (SELECT DISTINCT trade_date FROM staged_prices),
priced AS (
    SELECT ticker, count(*) AS bars, min(trade_date) AS first_price_date, max(trade_date) AS last_price_date
    FROM staged_prices GROUP BY 1
),
filed AS (
    SELECT cik, count(*) AS facts, min(filing_date) AS first_filing_date, max(filing_date) AS last_filing_date
    FROM first_reported_facts GROUP BY 1
)
SELECT
    ticker, cik, origin, coalesce(bars, 0) AS price_days, first_price_date, last_price_date,
    (SELECT count(*) FROM days WHERE trade_date BETWEEN first_price_date AND last_price_date) - price_days
        AS missing_days,
    coalesce(facts, 0) AS fact_count, first_filing_date, last_filing_date,
    cik IS NULL AS missing_cik, bars IS NULL AS missing_prices, facts IS NULL AS missing_filings,
    needs_sector AS missing_sector,
    (origin = 'current' AND last_price_date < (SELECT max(trade_date) FROM days)) IS TRUE AS stale_prices
FROM refresh_worklist LEFT JOIN priced USING (ticker) LEFT JOIN filed USING (cik)
