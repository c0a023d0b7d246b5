-- uses: snapshot_records
SELECT rebalance_date, ticker, sector, composite_score,
    (row_number() OVER (PARTITION BY rebalance_date ORDER BY composite_score DESC, ticker))::INT AS place
FROM snapshot_records WHERE is_research_signal_eligible AND isfinite(composite_score) QUALIFY place <= 8
