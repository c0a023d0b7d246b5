-- uses: growth_factor momentum_factor
SELECT rebalance_date, ticker,
    CASE WHEN growth_zscore IS NOT NULL THEN 'available'
        WHEN g.sector IS NULL THEN 'missing_sector'
        WHEN revenue IS NULL THEN 'missing_supported_annual_revenue'
        WHEN revenue_growth IS NULL THEN 'missing_comparable_revenue_pair'
        ELSE if(net_margin IS NULL, 'missing_same_period_income', 'invalid_ratio_or_normalization') END AS growth_status,
    if(momentum_zscore IS NULL, 'missing_momentum_input_or_normalization', 'available') AS momentum_status
FROM growth_factor g JOIN momentum_factor USING (rebalance_date, ticker)
