-- uses: selected_records
WITH ranked AS (
    SELECT rebalance_date, ticker, rank() OVER (PARTITION BY rebalance_date ORDER BY composite_score DESC) AS score_rank
    FROM selected_records WHERE isfinite(composite_score)
),
dates AS (
    SELECT rebalance_date, lag(rebalance_date) OVER (ORDER BY rebalance_date) AS previous_period
    FROM signal_snapshot GROUP BY rebalance_date
)
SELECT s.rebalance_date, s.ticker, sector_label, r.score_rank, previous_period,
    p.score_rank AS previous_rank, p.score_rank - r.score_rank AS rank_change
FROM selected_records s JOIN dates USING (rebalance_date)
LEFT JOIN ranked r USING (rebalance_date, ticker)
LEFT JOIN ranked p ON p.ticker = s.ticker AND p.rebalance_date = previous_period
