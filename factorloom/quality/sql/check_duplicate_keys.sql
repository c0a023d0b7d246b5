WITH keys AS (
    SELECT 'daily_prices' AS table_name, concat(upper(trim(ticker, ' ')), '|', trade_date) AS key_text
    FROM daily_prices WHERE isfinite(close_price) AND volume >= 0
    UNION ALL
    SELECT 'sector_fetches', concat(upper(trim(ticker, ' ')), '|', fetched_at::DATE)
    FROM sector_fetches WHERE sector IS NOT NULL
    UNION ALL
    SELECT 'company_facts',
        concat(cik, '|', metric_tag, '|', unit_name, '|', period_start, '|', period_end, '|', filing_date)
    FROM company_facts
    UNION ALL
    SELECT 'signal_snapshot', concat(ticker, '|', rebalance_date) FROM signal_snapshot
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
