-- uses: rank_ic
WITH centred AS (
    SELECT *, ic - avg(ic) OVER (PARTITION BY score_name, horizon_months) AS deviation,
        rank() OVER (PARTITION BY score_name, horizon_months ORDER BY rebalance_date) AS period
    FROM rank_ic
),
spreads AS (
    SELECT score_name, horizon_months,
        sum(a.deviation * b.deviation * greatest(1 - abs(a.period - b.period) / horizon_months, 0)) AS squares
    FROM centred a JOIN centred b USING (score_name, horizon_months) GROUP BY ALL
)
SELECT
    score_name, horizon_months, count(ic) AS period_count, avg(ic) AS mean_ic,
    if(period_count > horizon_months AND max(squares) >= 1e-12, sqrt(abs(max(squares))) / period_count, NULL)
        AS standard_error,
    mean_ic / standard_error AS t_statistic
FROM rank_ic NATURAL JOIN spreads GROUP BY score_name, horizon_months
