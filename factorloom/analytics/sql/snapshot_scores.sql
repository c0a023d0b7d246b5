-- One row per record and score, with a null score unless it is finite.
-- uses: snapshot_records
SELECT rebalance_date, ticker, sector_label, score_name, if(isfinite(x), x, NULL) AS score
FROM snapshot_records UNPIVOT INCLUDE NULLS (
    x FOR score_name IN (value_score, growth_score, momentum_score, quality_score, composite_score)
)
