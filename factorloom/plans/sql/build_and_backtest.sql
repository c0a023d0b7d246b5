-- uses: snapshot_records=audited_signals quintile_turnover_costs
WITH frame AS (
    SELECT DISTINCT rebalance_date, unnest([1, 2, 3, 4, 5]) AS quintile FROM research_sample
    WHERE (SELECT bool_or(is_research_signal_eligible) FROM research_sample)
)
SELECT
    rebalance_date, quintile, entry_date, exit_date, coalesce(position_count, 0) AS position_count,
    coalesce(priced_count, 0) AS priced_count, gross_return, traded_weight, net_return,
    coalesce(status, 'too_few_signals') AS status
FROM (SELECT *, 'Q' || quintile AS portfolio, 10 AS cost_bps FROM frame)
NATURAL LEFT JOIN (SELECT DISTINCT rebalance_date, entry_date, exit_date FROM quintile_positions)
NATURAL LEFT JOIN quintile_returns
NATURAL LEFT JOIN quintile_turnover_costs
