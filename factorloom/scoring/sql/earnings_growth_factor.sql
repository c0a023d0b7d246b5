-- uses: factor_zscores
SELECT r.*, zscore AS earnings_growth_zscore
FROM earnings_ratios r NATURAL JOIN factor_zscores WHERE factor = 'earnings'
