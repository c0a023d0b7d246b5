-- uses: membership_timeline
SELECT rebalance_date, ticker, 'outside_membership_window' AS problem FROM signal_snapshot s
WHERE NOT EXISTS (
    FROM membership_timeline w
    WHERE w.ticker = s.ticker AND rebalance_date >= valid_from AND rebalance_date < coalesce(valid_to, 'infinity')
)
UNION
SELECT rebalance_date, ticker, 'observation_in_strict_mode' FROM signal_snapshot WHERE membership_quality <> 'effective'
UNION
SELECT *, 'duplicate_grain' FROM (
    SELECT rebalance_date, ticker FROM signal_snapshot
    EXCEPT ALL SELECT DISTINCT rebalance_date, ticker FROM signal_snapshot
)
UNION
SELECT NULL, NULL, 'empty_grid' FROM signal_snapshot HAVING count(*) = 0
