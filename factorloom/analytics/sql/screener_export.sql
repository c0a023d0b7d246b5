-- uses: selected_records=snapshot_records rank_movement
WITH matches AS (
    SELECT rebalance_date, ticker, sector, if(isfinite(composite_score), composite_score, NULL) AS composite_score,
        score_rank, previous_rank, rank_change
    FROM selected_records JOIN rank_movement USING (rebalance_date, ticker)
    WHERE rebalance_date = (SELECT max(rebalance_date) FROM signal_snapshot)
        AND is_research_signal_eligible AND contains(ticker, 'A')
)
SELECT *, row_number() OVER (ORDER BY composite_score DESC NULLS LAST, ticker) AS report_order FROM matches
