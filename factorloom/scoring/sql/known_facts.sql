-- Every fact that each grid row could know, with its age.
-- uses: rebalance_grid first_reported_facts
SELECT
    rebalance_date, ticker, metric_tag, metric_value, period_start, period_end, available_date,
    rebalance_date - period_end AS age,
    CASE WHEN is_annual THEN 'year'
        WHEN unit_name = 'USD' AND duration_days BETWEEN 65 AND 115 THEN 'quarter'
        WHEN unit_name = 'USD' AND period_start IS NULL THEN 'balance'
        WHEN unit_name = 'SHARES' AND period_start IS NULL AND metric_value > 0
            AND metric_tag IN ('CommonStockSharesOutstanding', 'dei:EntityCommonStockSharesOutstanding')
            THEN 'share count' END AS kind
FROM rebalance_grid JOIN first_reported_facts USING (cik)
WHERE filing_date < rebalance_date AND kind IS NOT NULL
