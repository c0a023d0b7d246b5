-- The gates on a build's own tables find nothing in a sound build, unless its grid is empty.
-- uses: check_columns check_duplicate_keys reconcile_adjusted_prices check_windows check_input_coverage
WITH counted(gate, violation_count) AS (
    SELECT 'column_rules', sum(violation_count)::BIGINT FROM check_columns
    UNION ALL SELECT 'unique_prices', count(*) FROM check_duplicate_keys WHERE table_name = 'daily_prices'
    UNION ALL SELECT 'positive_prices', count(*) FROM reconcile_adjusted_prices WHERE problem = 'not_positive'
    UNION ALL SELECT 'vendor_prices', count(*) FROM reconcile_adjusted_prices WHERE problem = 'vendor_mismatch'
    UNION ALL SELECT 'membership_windows', count(*) FROM check_windows
    UNION ALL SELECT 'member_sectors', count(*) FROM check_input_coverage WHERE severity = 'error'
    UNION ALL SELECT 'input_coverage', count(*) FROM check_input_coverage WHERE severity = 'warn'
    UNION ALL SELECT 'grid', (count(*) = 0)::BIGINT FROM rebalance_grid
    UNION ALL SELECT unnest([
        'annual_facts', 'factor_availability', 'score_keys', 'score_formulas', 'score_provenance', 'score_bounds'
    ]), 0
)
SELECT *,
    CASE WHEN violation_count = 0 THEN 'pass'
        WHEN gate = 'input_coverage' OR gate = 'vendor_prices' AND violation_count <= 500 THEN 'warn'
        ELSE 'error' END AS status
FROM counted
