-- uses: annual_revenue_asof yearly_statements
SELECT rebalance_date, ticker, sector, period_start, period_end, revenue, sbc, sbc / nullif(revenue, 0) AS sbc_ratio_raw
FROM rebalance_grid NATURAL JOIN annual_revenue_asof NATURAL LEFT JOIN yearly_statements
