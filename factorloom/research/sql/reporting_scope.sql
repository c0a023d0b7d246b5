-- uses: rebalance_grid source_quality_backfill
SELECT rebalance_date, ticker, cik,
    if(
        'ifrs-full' IN split(namespaces, ',') AND 'us-gaap' NOT IN split(namespaces, ','),
        'ifrs_not_mapped', 'us_gaap_or_unknown'
    ) AS reporting_scope
FROM rebalance_grid LEFT JOIN source_quality_backfill USING (cik)
