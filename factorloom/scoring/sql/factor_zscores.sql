-- uses: factor_values
WITH usable AS (SELECT * FROM factor_values WHERE isfinite(x)),
sectors AS (
    SELECT factor, rebalance_date, sector, avg(x) AS mean, stddev_samp(x) AS spread
    FROM usable GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT x) > 1
),
periods AS (
    SELECT factor, rebalance_date, avg(x) AS mean, stddev_samp(x) AS spread
    FROM usable GROUP BY ALL HAVING count(DISTINCT x) > 1
),
scored AS (
    SELECT factor, rebalance_date, ticker,
        list_median([-3, (x - coalesce(s.mean, p.mean)) / coalesce(s.spread, p.spread), 3]) AS zscore,
        if(s.mean IS NULL, 'period', 'sector') AS basis
    FROM usable JOIN periods p USING (factor, rebalance_date) LEFT JOIN sectors s USING (factor, rebalance_date, sector)
    WHERE sector IS NOT NULL
)
SELECT factor, rebalance_date, ticker, zscore, basis FROM factor_values NATURAL LEFT JOIN scored
