-- uses: factor_zscores
SELECT r.*, zscore AS momentum_zscore FROM momentum_ratios r NATURAL JOIN factor_zscores WHERE factor = 'momentum'
