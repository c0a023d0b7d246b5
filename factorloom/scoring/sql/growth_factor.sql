-- uses: factor_zscores
SELECT r.*, zscore AS growth_zscore FROM growth_ratios r NATURAL JOIN factor_zscores WHERE factor = 'growth'
