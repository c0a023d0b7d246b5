-- uses: snapshot_scores
SELECT * FROM (
    SELECT sector_label, score_name, if(rebalance_date = max(rebalance_date) OVER (), score, NULL) AS score
    FROM snapshot_scores
) PIVOT (
    median(score)
    FOR score_name IN ('value_score', 'growth_score', 'momentum_score', 'quality_score', 'composite_score')
)
