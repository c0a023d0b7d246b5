-- uses: snapshot_records
WITH tried AS (SELECT rebalance_date, composite_score AS x, unnest(range(1, 21))::INT AS bin_no FROM snapshot_records),
edged AS (SELECT *, (3 * bin_no - 33) / 10 AS bin_low, (3 * bin_no - 30) / 10 AS bin_high FROM tried)
SELECT * EXCLUDE (x), count(*) FILTER (x >= bin_low AND x < bin_high OR x = 3 AND bin_no = 20) AS record_count
FROM edged GROUP BY ALL
