-- uses: momentum_ratios growth_ratios sbc_ratios fcf_ratios earnings_ratios ev_sales_ratios
SELECT rebalance_date, ticker, sector, 'momentum' AS factor, momentum_raw AS x FROM momentum_ratios
UNION ALL SELECT rebalance_date, ticker, sector, 'growth', rule_of_40_raw FROM growth_ratios
UNION ALL SELECT rebalance_date, ticker, sector, 'sbc', -sbc_ratio_raw FROM sbc_ratios
UNION ALL SELECT rebalance_date, ticker, sector, 'fcf', fcf_yield_raw FROM fcf_ratios
UNION ALL SELECT rebalance_date, ticker, sector, 'earnings', earnings_growth_raw FROM earnings_ratios
UNION ALL SELECT rebalance_date, ticker, sector, 'ev_sales', -ev_sales_raw FROM ev_sales_ratios
