-- uses: quintile_positions
WITH held AS (
    SELECT *, 'Q' || quintile AS portfolio FROM quintile_positions
    UNION ALL SELECT *, 'ALL' FROM quintile_positions
    UNION ALL SELECT *, 'SPREAD' FROM quintile_positions WHERE quintile IN (1, 5)
)
SELECT
    rebalance_date, portfolio, count(*) AS position_count, count(forward_return) AS priced_count,
    if(
        portfolio = 'SPREAD',
        avg(forward_return) FILTER (quintile = 5) - avg(forward_return) FILTER (quintile = 1),
        avg(forward_return)
    ) AS gross_return,
    CASE WHEN count(exit_date) = 0 THEN 'pending' WHEN priced_count < position_count THEN 'partial'
        ELSE 'complete' END AS status
FROM held GROUP BY 1, 2
