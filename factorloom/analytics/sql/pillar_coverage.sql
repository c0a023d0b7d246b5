-- uses: snapshot_scores
SELECT rebalance_date, score_name, count(score) AS available_count, count(*) AS universe_count,
    100 * available_count / universe_count AS coverage_pct
FROM snapshot_scores WHERE rebalance_date <= DATE '2024-12-31' GROUP BY 1, 2
QUALIFY dense_rank() OVER (ORDER BY rebalance_date DESC) <= 24
