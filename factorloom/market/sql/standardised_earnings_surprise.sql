-- uses: first_reported_facts
WITH quarters AS (
    SELECT DISTINCT ON (cik, period_end) cik, period_end, available_date, metric_value AS eps
    FROM first_reported_facts
    WHERE metric_tag = 'EarningsPerShareBasic' AND unit_name = 'USD/SHARES' AND duration_days BETWEEN 65 AND 115
    ORDER BY available_date, period_start DESC
),
changes AS (
    SELECT q.*, round(q.eps - max_by(e.eps, e.period_end), 6) AS eps_change
    FROM quarters q LEFT JOIN quarters e
        ON e.cik = q.cik AND e.available_date <= q.available_date AND q.period_end - e.period_end BETWEEN 335 AND 395
    GROUP BY 1, 2, 3, 4
),
baselines AS (
    SELECT q.*, list(e.eps_change ORDER BY e.period_end DESC)[:8] AS earlier
    FROM changes q LEFT JOIN changes e
        ON e.cik = q.cik AND e.available_date <= q.available_date AND e.period_end < q.period_end
        AND e.eps_change IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier),
    CASE WHEN len(earlier) = 8 AND list_min(earlier) < list_max(earlier)
        THEN eps_change / list_stddev_samp(earlier) END AS sue
FROM baselines
