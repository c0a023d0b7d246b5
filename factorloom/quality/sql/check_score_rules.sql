-- uses: snapshot_records
WITH listed AS (
    SELECT *, [value_score, growth_score, momentum_score, quality_score] AS pillars,
        list_append(pillars, composite_score) AS scores
    FROM snapshot_records
),
tested AS (
    SELECT
        rebalance_date, ticker,
        unnest(['out_of_bounds', 'pillar_count', 'eligibility', 'composite_presence', 'composite_formula']) AS problem,
        unnest([
            len([x FOR x IN scores IF NOT isfinite(x) OR abs(x) > 3 + 1e-9]) > 0,
            available_pillar_count IS DISTINCT FROM list_count(pillars),
            is_score_eligible IS DISTINCT FROM (list_count(pillars) = 4),
            (composite_score IS NULL) = (list_count(pillars) = 4),
            len([x FOR x IN scores IF isfinite(x)]) = 5 AND abs(composite_score - 0.25 * list_sum(pillars)) > 1e-9
        ]) AS applies
    FROM listed
)
SELECT * EXCLUDE (applies) FROM tested WHERE applies
