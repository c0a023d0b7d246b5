-- uses: snapshot_records
WITH counted AS (
    SELECT
        rebalance_date, count(*) AS universe_count, count(*) FILTER (is_research_signal_eligible) AS eligible_count,
        universe_count - eligible_count AS excluded_count,
        count(*) FILTER (NOT isnan(composite_score)) AS composite_count,
        100 * eligible_count / universe_count AS coverage_pct
    FROM snapshot_records GROUP BY 1
)
SELECT c.*,
    c.universe_count - p.universe_count AS universe_change, c.eligible_count - p.eligible_count AS eligible_change,
    c.excluded_count - p.excluded_count AS excluded_change, c.coverage_pct - p.coverage_pct AS coverage_pct_change
FROM counted c ASOF LEFT JOIN counted p ON c.rebalance_date > p.rebalance_date
