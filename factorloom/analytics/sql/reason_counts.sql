-- uses: snapshot_records
WITH statuses AS (
    SELECT rebalance_date, fcf_status AS fcf, sbc_status AS sbc, growth_status AS growth, quality_status AS quality,
        if(NOT isnan(momentum_score), 'available', 'missing_momentum_input_or_normalization') AS momentum
    FROM snapshot_records
)
SELECT rebalance_date, factor, status, count(*) AS record_count
FROM statuses UNPIVOT (status FOR factor IN (fcf, sbc, growth, quality, momentum))
WHERE status <> 'available' GROUP BY ALL
