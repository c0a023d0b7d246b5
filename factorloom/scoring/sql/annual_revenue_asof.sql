-- uses: known_facts
WITH revenues AS (
    SELECT *, row_number() OVER (ORDER BY period_end DESC, priority, available_date DESC, period_start DESC) AS place
    FROM (
        SELECT *, list_position(
            ['Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet'], metric_tag
        ) AS priority
        FROM known_facts WHERE kind = 'year' AND priority IS NOT NULL
    )
),
newest AS (SELECT DISTINCT ON (rebalance_date, ticker) * FROM revenues WHERE age BETWEEN 0 AND 550 ORDER BY place),
earlier AS (
    SELECT rebalance_date, ticker,
        min_by(r.metric_value, r.place) AS previous_revenue, min_by(r.period_end, r.place) AS previous_period_end
    FROM newest n JOIN revenues r USING (rebalance_date, ticker)
    WHERE n.period_start - r.period_start BETWEEN 330 AND 400 AND r.age - n.age BETWEEN 330 AND 400
    GROUP BY ALL
)
SELECT rebalance_date, ticker, metric_value AS revenue, metric_tag, period_start, period_end, available_date,
    previous_revenue, previous_period_end
FROM rebalance_grid LEFT JOIN newest USING (rebalance_date, ticker) LEFT JOIN earlier USING (rebalance_date, ticker)
