-- uses: snapshot_records
SELECT
    rebalance_date, sector_label, count(*) AS universe_count,
    count(*) FILTER (is_research_signal_eligible) AS eligible_count, universe_count - eligible_count AS excluded_count,
    100 * eligible_count / universe_count AS coverage_pct,
    row_number() OVER (PARTITION BY rebalance_date ORDER BY coverage_pct DESC, sector_label) AS report_order
FROM snapshot_records GROUP BY 1, 2
