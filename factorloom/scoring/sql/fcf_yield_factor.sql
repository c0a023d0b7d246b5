-- uses: factor_zscores
SELECT r.*, zscore AS fcf_yield_zscore FROM fcf_ratios r NATURAL JOIN factor_zscores WHERE factor = 'fcf'
