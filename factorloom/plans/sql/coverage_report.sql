-- uses: input_flags
SELECT
    rebalance_date, coalesce(sector_label, '__ALL__') AS sector_label, count(*) AS universe_count,
    count(growth_score) AS growth_count, count(momentum_score) AS momentum_count, count(value_score) AS value_count,
    count(quality_score) AS quality_proxy_count, count(composite_score) AS composite_count,
    floor(10000 * composite_count / universe_count + 0.5) / 100 AS composite_coverage_pct,
    sum(COLUMNS('^((?:missing|unavailable|multi)_.*)$')::INT)::BIGINT AS "\1_count"
FROM input_flags NATURAL JOIN score_build GROUP BY rebalance_date, ROLLUP (sector_label)
