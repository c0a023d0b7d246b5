-- uses: factor_zscores
SELECT r.*, zscore AS ev_sales_zscore FROM ev_sales_ratios r NATURAL JOIN factor_zscores WHERE factor = 'ev_sales'
