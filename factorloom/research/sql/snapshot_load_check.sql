WITH cleaned AS (
    SELECT
        * REPLACE (
            if(isnan(composite_score), NULL, composite_score) AS composite_score,
            if(isnan(signal_price), NULL, signal_price) AS signal_price
        ),
        [x FOR x IN [value_score, growth_score, momentum_score, quality_score] IF NOT isnan(x)] AS pillars,
        len(pillars) = 4 AS complete
    FROM signal_snapshot
),
counted AS (
    SELECT
        (count(*) = 0)::BIGINT AS has_rows,
        count(*) - count(DISTINCT (rebalance_date, ticker)) AS unique_keys,
        count(*) FILTER ((is_score_eligible = is_research_signal_eligible) IS NULL) AS flags_present,
        count(*) FILTER (len([x FOR x IN pillars || [composite_score, signal_price] IF isinf(x)]) > 0) AS no_infinity,
        count(*) FILTER ((composite_score IS NULL) = complete) AS composite_presence,
        count(*) FILTER (
            complete AND isfinite(list_sum(pillars)) AND isfinite(composite_score)
            AND abs(composite_score - list_avg(pillars)) > 1e-10 + 1e-5 * abs(composite_score)
        ) AS composite_formula,
        count(*) FILTER (is_score_eligible <> complete) AS score_flag,
        count(*) FILTER (
            is_research_signal_eligible <> coalesce(
                complete AND cik IS NOT NULL AND sector IS NOT NULL AND signal_price > 0
                AND fcf_age_days BETWEEN 0 AND 550 AND sbc_age_days BETWEEN 0 AND 550
                AND growth_age_days BETWEEN 0 AND 550 AND shares_age_days BETWEEN 0 AND 400
                AND quarter_age_days BETWEEN 0 AND 200,
                false
            )
        ) AS signal_flag
    FROM cleaned
)
SELECT *, violation_count = 0 AS passed FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE violation_count)
