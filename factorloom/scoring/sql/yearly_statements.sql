-- The figures that each grid row knows for each yearly period.
-- uses: known_facts
SELECT
    rebalance_date, ticker, period_start, period_end,
    max(metric_value) FILTER (metric_tag = 'NetIncomeLoss') AS net_income,
    max(metric_value) FILTER (metric_tag = 'ShareBasedCompensation') AS sbc,
    max(metric_value) FILTER (metric_tag = 'PaymentsToAcquirePropertyPlantAndEquipment') AS capex,
    list(metric_tag) AS tags
FROM known_facts WHERE kind = 'year' GROUP BY ALL
