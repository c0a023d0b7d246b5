-- uses: snapshot_scores
SELECT rebalance_date, sector_label, score_name, median(score) AS median_score, count(score) AS available_count,
    count(*) AS universe_count, 100 * available_count / universe_count AS coverage_pct
FROM snapshot_scores GROUP BY 1, 2, 3
