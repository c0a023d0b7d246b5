-- uses: rank_ic
SELECT score_name, horizon_months, count(ic) AS period_count, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic,
    CASE WHEN std_ic >= 1e-12 THEN mean_ic / std_ic END AS ic_ratio
FROM rank_ic GROUP BY 1, 2
