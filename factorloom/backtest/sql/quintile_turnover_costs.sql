-- uses: quintile_returns
WITH weighted AS (
    SELECT rebalance_date, quintile, ticker,
        (SELECT min(n.rebalance_date) FROM quintile_positions n WHERE n.rebalance_date > p.rebalance_date) AS next_date,
        1 / count(*) OVER book AS target,
        coalesce(1 + forward_return, 1) / sum(coalesce(1 + forward_return, 1)) OVER book AS drifted
    FROM quintile_positions p WINDOW book AS (PARTITION BY rebalance_date, quintile)
),
trades AS (
    SELECT rebalance_date, quintile, unnest([0, 5, 10, 20]) AS cost_bps,
        sum(abs(coalesce(target, 0) - coalesce(drifted, 0))) AS traded_weight
    FROM (SELECT rebalance_date, quintile, ticker, target FROM weighted)
    NATURAL FULL JOIN (SELECT next_date AS rebalance_date, quintile, ticker, drifted FROM weighted)
    GROUP BY 1, 2
)
SELECT t.*, 0.5 * traded_weight AS one_way_turnover, traded_weight * cost_bps / 10000 AS cost_return,
    gross_return - cost_return AS net_return
FROM trades t JOIN quintile_returns r ON r.rebalance_date = t.rebalance_date AND portfolio = 'Q' || quintile
