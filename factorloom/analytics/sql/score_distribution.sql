-- uses: snapshot_scores
SELECT
    rebalance_date, score_name, count(*) AS universe_count, count(score) AS available_count,
    count(*) - count(score) AS missing_count, avg(score) AS mean_score, min(score) AS min_score,
    quantile_cont(score, 0.25) AS q25, median(score) AS median_score, quantile_cont(score, 0.75) AS q75,
    max(score) AS max_score
FROM snapshot_scores GROUP BY 1, 2
