-- uses: rebalance_grid_observed snapshot_records
WITH compared AS (
    SELECT
        rebalance_date, ticker, unnest(['sector', 'cik', 'membership_quality', 'identifier_quality']) AS problem,
        unnest([g.sector, g.cik, g.membership_quality, g.identifier_quality]) AS grid_value,
        unnest([s.sector, s.cik, s.membership_quality, s.identifier_quality]) AS snapshot_value
    FROM rebalance_grid_observed g JOIN snapshot_records s USING (rebalance_date, ticker)
)
SELECT * FROM compared WHERE grid_value IS DISTINCT FROM snapshot_value
UNION ALL
SELECT rebalance_date, ticker, 'missing_gold_key', NULL, NULL
FROM rebalance_grid_observed ANTI JOIN snapshot_records USING (rebalance_date, ticker)
UNION ALL
SELECT rebalance_date, ticker, 'extra_gold_key', NULL, NULL
FROM snapshot_records ANTI JOIN rebalance_grid_observed USING (rebalance_date, ticker)
