-- uses: factor_zscores
SELECT r.*, zscore AS sbc_zscore FROM sbc_ratios r NATURAL JOIN factor_zscores WHERE factor = 'sbc'
