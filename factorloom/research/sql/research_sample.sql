-- uses: score_build fcf_status sbc_status growth_momentum_status quality_status
SELECT
    s.*, shares_source_tag,
    rebalance_date - f.period_end AS fcf_age_days,
    rebalance_date - r.period_end AS sbc_age_days,
    rebalance_date - r.period_end AS growth_age_days,
    rebalance_date - shares_date AS shares_age_days,
    rebalance_date - e.period_end AS quarter_age_days,
    price AS signal_price, a.fcf_status, b.sbc_status, c.growth_status, d.quality_status,
    (
        is_score_eligible AND cik IS NOT NULL AND s.sector IS NOT NULL AND price > 0
        AND fcf_age_days BETWEEN 0 AND 550 AND sbc_age_days BETWEEN 0 AND 550
        AND shares_age_days BETWEEN 0 AND 400 AND quarter_age_days BETWEEN 0 AND 200
    ) IS TRUE AS is_research_signal_eligible
FROM score_build s
JOIN fcf_ratios f USING (rebalance_date, ticker) JOIN annual_revenue_asof r USING (rebalance_date, ticker)
JOIN shares_asof USING (rebalance_date, ticker) JOIN earnings_ratios e USING (rebalance_date, ticker)
JOIN fcf_status a USING (rebalance_date, ticker) JOIN sbc_status b USING (rebalance_date, ticker)
JOIN growth_momentum_status c USING (rebalance_date, ticker) JOIN quality_status d USING (rebalance_date, ticker)
