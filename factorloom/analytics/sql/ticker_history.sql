-- uses: snapshot_records
WITH slots AS (
    SELECT unnest((SELECT list(DISTINCT rebalance_date) FROM signal_snapshot)) AS rebalance_date, ticker
    FROM (SELECT DISTINCT ticker FROM signal_snapshot)
)
SELECT rebalance_date, ticker, sector_label IS NOT NULL AS present_in_universe,
    if(isfinite(COLUMNS('_score$')), COLUMNS('_score$'), NULL), is_research_signal_eligible
FROM slots NATURAL LEFT JOIN snapshot_records
