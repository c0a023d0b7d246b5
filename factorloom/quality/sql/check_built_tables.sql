-- A sound build breaks no rule, except where the membership history has no identifier_quality.
-- uses: score_build adjusted_prices first_reported_facts sector_refresh rebalance_grid
WITH built(table_name, row_count, required) AS (
    SELECT 'adjusted_prices', count(*), ['ticker', 'trade_date', 'adjusted_close_price'] FROM adjusted_prices
    UNION ALL SELECT 'first_reported_facts', count(*), ['cik', 'metric_tag', 'period_end', 'available_date']
    FROM first_reported_facts
    UNION ALL SELECT 'sector_refresh', count(*), ['ticker', 'sector'] FROM sector_refresh
    UNION ALL SELECT unnest([
        'rebalance_grid', 'momentum_factor', 'growth_factor', 'fcf_yield_factor', 'sbc_factor',
        'earnings_growth_factor', 'value_pillar', 'growth_pillar', 'momentum_pillar', 'quality_pillar'
    ]), count(*), ['rebalance_date', 'ticker'] FROM rebalance_grid
    UNION ALL SELECT 'score_build', count(*), [
        'rebalance_date', 'ticker', 'membership_quality', 'identifier_quality', 'available_pillar_count',
        'is_score_eligible'
    ] FROM score_build
),
unlabelled AS (
    SELECT 'identifier_quality' AS column_name, count(*) AS found FROM score_build WHERE identifier_quality IS NULL
)
SELECT table_name, if(column_name = '*', 'unique', 'not_null') AS rule_name, column_name, row_count,
    coalesce(found, 0) AS violation_count, violation_count = 0 AS passed
FROM (SELECT *, unnest(required || ['*']) AS column_name FROM built) LEFT JOIN unlabelled USING (column_name)
