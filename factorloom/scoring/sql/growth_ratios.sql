-- uses: annual_revenue_asof yearly_statements
SELECT
    rebalance_date, ticker, sector, revenue, previous_revenue, net_income,
    (revenue - previous_revenue) / abs(nullif(previous_revenue, 0)) AS revenue_growth,
    net_income / nullif(revenue, 0) AS net_margin,
    revenue_growth + net_margin AS rule_of_40_raw
FROM rebalance_grid NATURAL JOIN annual_revenue_asof NATURAL LEFT JOIN yearly_statements
