-- uses: staged_facts staged_prices rebalance_grid index_contribution
WITH sessions AS (
    SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS session_before
    FROM (SELECT DISTINCT trade_date FROM staged_prices)
),
moves AS (
    SELECT c.*, EXISTS (
        FROM staged_facts f WHERE f.cik = g.cik AND f.filing_date >= s.session_before AND f.filing_date < c.trade_date
    ) AS reported
    FROM index_contribution c
    JOIN sessions s ON s.trade_date = c.trade_date
    JOIN rebalance_grid g ON g.ticker = c.ticker AND date_diff('month', g.rebalance_date, c.trade_date) = 1
)
SELECT trade_date, count(*) AS holding_count, sum(coalesce(contribution, 0)) AS index_return,
    sum(reported::INT)::BIGINT AS reporting_count,
    sum(reported::INT * weight) AS reporting_weight,
    sum(reported::INT * coalesce(contribution, 0)) AS reporting_contribution
FROM moves
GROUP BY trade_date
