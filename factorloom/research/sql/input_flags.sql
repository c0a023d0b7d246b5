-- uses: score_build fcf_yield_factor sbc_factor
SELECT
    rebalance_date, ticker, coalesce(s.sector, '__MISSING_SECTOR__') AS sector_label,
    cik IS NULL AS missing_cik, price IS NULL AS missing_price, s.sector IS NULL AS missing_sector,
    ocf IS NULL AS missing_ocf, capex IS NULL AS missing_capex, reported_shares IS NULL AS missing_shares,
    (market_cap > 0) IS NOT TRUE AS unavailable_market_cap, issuer_ticker_count > 1 AS multi_class_issuer,
    (revenue <> 0) IS NOT TRUE AS unavailable_sbc_revenue, sbc IS NULL AS missing_sbc,
    fcf_yield_zscore IS NULL AS missing_fcf_score, sbc_zscore IS NULL AS missing_sbc_score,
    growth_score IS NULL AS missing_growth_score, momentum_score IS NULL AS missing_momentum_score,
    quality_score IS NULL AS missing_quality_proxy_score
FROM score_build s JOIN fcf_yield_factor USING (rebalance_date, ticker)
JOIN shares_asof USING (rebalance_date, ticker) JOIN sbc_factor USING (rebalance_date, ticker)
