-- uses: snapshot_records
SELECT rebalance_date,
    if(
        fcf_status = 'available',
        if(sbc_status = 'available', 'has_value', 'lacks_sbc'),
        if(sbc_status = 'available', 'lacks_fcf', 'lacks_both')
    ) AS shortfall_group,
    count(*) AS record_count
FROM snapshot_records GROUP BY 1, 2
