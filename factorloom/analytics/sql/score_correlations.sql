-- uses: snapshot_scores
WITH pairs AS (
    SELECT rebalance_date, a.score_name AS left_score, b.score_name AS right_score, a.score AS x, b.score AS y
    FROM snapshot_scores a JOIN snapshot_scores b USING (rebalance_date, ticker)
),
ranked AS (
    -- The rank from below less the rank from above is the average rank, shifted and doubled.
    SELECT rebalance_date, left_score, right_score,
        rank() OVER (pair ORDER BY x) - rank() OVER (pair ORDER BY x DESC) AS x_rank,
        rank() OVER (pair ORDER BY y) - rank() OVER (pair ORDER BY y DESC) AS y_rank
    FROM pairs WHERE x + y IS NOT NULL
    WINDOW pair AS (PARTITION BY rebalance_date, left_score, right_score)
)
SELECT rebalance_date, left_score, right_score, count(x_rank) AS sample_count,
    CASE WHEN sample_count >= 3 AND max(x_rank) > 0 AND max(y_rank) > 0 THEN corr(x_rank, y_rank) END AS correlation
FROM (SELECT DISTINCT rebalance_date, left_score, right_score FROM pairs) NATURAL LEFT JOIN ranked GROUP BY 1, 2, 3
