-- uses: snapshot_records
SELECT rebalance_date, avg(if(isfinite(COLUMNS('_score$')), 100, 0)) FROM snapshot_records GROUP BY 1
