-- uses: price_truncation_guard
WITH accepted AS (SELECT ticker FROM price_truncation_guard WHERE status = 'accepted')
SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker), 'stored' AS origin
FROM daily_prices WHERE upper(trim(ticker, ' ')) NOT IN (FROM accepted)
UNION ALL
SELECT * EXCLUDE (bad_field_count), 'download'
FROM typed_price_downloads WHERE ticker IN (FROM accepted) AND trade_date IS NOT NULL
