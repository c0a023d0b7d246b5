-- uses: known_facts
WITH quarters AS (
    SELECT *, row_number() OVER (ORDER BY period_end DESC, available_date DESC, period_start DESC) AS place
    FROM known_facts WHERE kind = 'quarter' AND metric_tag = 'NetIncomeLoss'
),
newest AS (SELECT DISTINCT ON (rebalance_date, ticker) * FROM quarters WHERE age BETWEEN 0 AND 200 ORDER BY place),
earlier AS (
    SELECT rebalance_date, ticker,
        min_by(q.metric_value, q.place) AS previous_net_income, min_by(q.period_end, q.place) AS previous_period_end
    FROM newest n JOIN quarters q USING (rebalance_date, ticker) WHERE q.age - n.age BETWEEN 335 AND 395 GROUP BY ALL
)
SELECT rebalance_date, ticker, sector, metric_value AS net_income, period_end, previous_net_income, previous_period_end,
    (net_income - previous_net_income) / abs(nullif(previous_net_income, 0)) AS earnings_growth_raw
FROM rebalance_grid LEFT JOIN newest USING (rebalance_date, ticker) LEFT JOIN earlier USING (rebalance_date, ticker)
