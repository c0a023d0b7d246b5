-- uses: rebalance_grid universe_scd2_snapshot
WITH flagged AS (
    SELECT 'warn' AS severity, rebalance_date, ticker, cik IS NULL AS missing_cik,
        NOT EXISTS (FROM staged_prices p WHERE p.ticker = g.ticker AND trade_date = rebalance_date) AS missing_price,
        sector IS NULL AS missing_sector
    FROM rebalance_grid g
)
SELECT * FROM flagged WHERE missing_cik OR missing_price OR missing_sector
UNION ALL
SELECT 'error', NULL, ticker, NULL, NULL, true
FROM universe_scd2_snapshot ANTI JOIN sector_refresh USING (ticker) WHERE valid_to IS NULL
