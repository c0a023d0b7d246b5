-- uses: snapshot_records
SELECT rebalance_date, ticker, sector, 'composite' AS factor, composite_score AS x FROM snapshot_records
