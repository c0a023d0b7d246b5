-- uses: fcf_yield_factor sbc_factor
SELECT rebalance_date, ticker, f.sector, fcf_yield_zscore, sbc_zscore, (fcf_yield_zscore + sbc_zscore) / 2 AS value_score
FROM fcf_yield_factor f JOIN sbc_factor USING (rebalance_date, ticker)
