-- uses: research_sample snapshot_records
WITH counted AS (
    SELECT
        rebalance_date, if(grouping(sector) = 1, '__ALL__', coalesce(sector, '__MISSING_SECTOR__')) AS sector_label,
        count(*) AS universe_count, count(COLUMNS('^(.*)_score$')) AS "\1_count",
        count(*) FILTER (is_research_signal_eligible) AS research_signal_count,
        floor(10000 * count(composite_score) / count(*) + 0.5) / 100 AS composite_coverage_pct
    FROM research_sample GROUP BY rebalance_date, ROLLUP (sector)
),
baseline AS (
    SELECT rebalance_date, '__ALL__' AS sector_label,
        count(composite_score) AS before_composite_count, count(value_score) AS before_value_count
    FROM snapshot_records GROUP BY 1
)
SELECT * FROM counted NATURAL LEFT JOIN baseline
