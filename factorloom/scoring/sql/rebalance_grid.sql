-- uses: member_windows rebalance_calendar sector_refresh
SELECT DISTINCT ON (rebalance_date, ticker) rebalance_date, ticker, cik, sector, membership_quality, identifier_quality
FROM member_windows
JOIN rebalance_calendar ON rebalance_date >= valid_from AND (rebalance_date >= valid_to) IS NOT TRUE
LEFT JOIN sector_refresh USING (ticker)
WHERE ticker <> ''
ORDER BY rebalance_date, ticker, valid_from DESC, cik NULLS LAST, membership_quality, identifier_quality NULLS LAST
