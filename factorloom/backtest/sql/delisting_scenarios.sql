-- uses: quintile_positions
WITH quotes AS (SELECT * FROM adjusted_prices WHERE adjusted_close_price > 0),
windows AS (
    SELECT ticker, if(valid_to <= DATE '2025-03-17', valid_to, NULL) AS closed_on FROM membership_history
    WHERE valid_from < coalesce(valid_to, 'infinity')
),
departures AS (
    SELECT ticker, max(coalesce(closed_on, 'infinity')) AS left_on FROM windows
    GROUP BY 1 HAVING left_on < (SELECT max(closed_on) FROM windows)
),
notices AS (
    SELECT DISTINCT ON (1) upper(trim(ticker, ' ')) AS ticker, delisted_on, final_proceeds
    FROM delisting_events ORDER BY notice_no DESC
),
traced AS (
    SELECT p.*, q.adjusted_close_price AS last_price,
        delisted_on - q.trade_date BETWEEN 1 AND 45 AND delisted_on <= DATE '2025-03-17' AS notified,
        if(notified AND isfinite(final_proceeds) AND final_proceeds >= 0, final_proceeds, NULL) AS proceeds,
        CASE WHEN status <> 'missing_exit' THEN NULL
            WHEN EXISTS (FROM quotes l WHERE l.ticker = p.ticker AND l.trade_date > exit_date) THEN 'halted'
            WHEN notified OR left_on <= q.trade_date + 45 THEN 'delisted' ELSE 'unexplained' END AS fate
    FROM quintile_positions p LEFT JOIN departures USING (ticker) LEFT JOIN notices USING (ticker)
    ASOF LEFT JOIN quotes q ON q.ticker = p.ticker AND exit_date > q.trade_date
    WHERE status <> 'pending'
),
tried AS (
    SELECT *,
        unnest(['last_price', 'haircut_30', 'haircut_55', 'total_loss', 'worst_case', 'notified_proceeds']) AS scenario,
        unnest(CASE fate WHEN 'halted' THEN [1, 1, 1, 1, 1, 1] WHEN 'unexplained' THEN [1, 1, 1, 1, 0, 1]
            WHEN 'delisted' THEN [1, 0.7, 0.45, 0, 0, coalesce(proceeds / last_price, 0.7)] END) AS recovered
    FROM traced
)
SELECT
    rebalance_date, quintile, scenario, count(*) AS position_count, count(forward_return) AS priced_count,
    count(*) FILTER (fate = 'halted') AS halted_count, count(*) FILTER (fate = 'delisted') AS delisted_count,
    count(*) FILTER (fate = 'unexplained') AS unexplained_count, avg(forward_return) AS reported_return,
    avg(if(fate IS NULL, forward_return, recovered * last_price / entry_price - 1)) AS scenario_return,
    reported_return - scenario_return AS survivorship_bias
FROM tried GROUP BY 1, 2, 3
