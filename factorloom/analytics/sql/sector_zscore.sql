-- uses: factor_values=snapshot_composites factor_zscores
SELECT rebalance_date, ticker, sector, zscore, basis FROM factor_values NATURAL JOIN factor_zscores
