-- uses: rank_ic
WITH periods AS (SELECT DISTINCT rebalance_date, exit_date FROM forward_returns WHERE horizon_months = 1),
training AS (
    SELECT p.rebalance_date, t.rebalance_date AS trained_on
    FROM periods p JOIN periods t ON t.exit_date <= p.rebalance_date
    QUALIFY row_number() OVER (PARTITION BY p.rebalance_date ORDER BY t.rebalance_date DESC) <= 12
),
strengths AS (
    SELECT t.rebalance_date, score_name, if(avg(ic) >= 1e-12, avg(ic), 0) AS strength
    FROM training t JOIN rank_ic i ON i.rebalance_date = trained_on
    WHERE horizon_months = 1 AND score_name <> 'composite_score' GROUP BY 1, 2 HAVING count(*) = 12
),
weighted AS (
    SELECT rebalance_date, ticker, score_name, score,
        coalesce(strength / nullif(sum(strength) OVER (PARTITION BY rebalance_date, ticker), 0), 0.25) AS weight
    FROM forward_returns NATURAL JOIN snapshot_scores NATURAL LEFT JOIN strengths
    WHERE horizon_months = 1 AND score_name <> 'composite_score'
)
SELECT
    rebalance_date, ticker,
    max(weight) FILTER (score_name = 'value_score') AS value_weight,
    max(weight) FILTER (score_name = 'growth_score') AS growth_weight,
    max(weight) FILTER (score_name = 'momentum_score') AS momentum_weight,
    max(weight) FILTER (score_name = 'quality_score') AS quality_weight,
    if(count(score) = 4, sum(weight * score), NULL) AS weighted_score
FROM weighted GROUP BY 1, 2
