-- uses: factor_zscores
WITH pillars AS (
    SELECT
        rebalance_date, ticker,
        0.5 * (max(zscore) FILTER (factor = 'fcf') + max(zscore) FILTER (factor = 'sbc')) AS value_score,
        max(zscore) FILTER (factor = 'growth') AS growth_score,
        max(zscore) FILTER (factor = 'momentum') AS momentum_score,
        max(zscore) FILTER (factor = 'earnings') AS quality_score,
        [value_score, growth_score, momentum_score, quality_score] AS scores
    FROM factor_zscores GROUP BY 1, 2
)
SELECT
    * EXCLUDE (scores), list_count(scores)::INT AS available_pillar_count,
    if(available_pillar_count = 4, list_avg(scores), NULL) AS composite_score,
    composite_score IS NOT NULL AS is_score_eligible
FROM rebalance_grid NATURAL JOIN pillars
