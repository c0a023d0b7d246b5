-- uses: research_sample
WITH tried AS (
    SELECT *, unnest(['build', 'tight', 'strict']) AS policy,
        unnest([550, 450, 365]) AS yearly, unnest([400, 200, 120]) AS shares, unnest([200, 135, 100]) AS quarterly
    FROM research_sample
)
SELECT
    policy, rebalance_date, count(*) AS universe_count,
    count(*) FILTER (
        is_research_signal_eligible AND greatest(fcf_age_days, sbc_age_days, growth_age_days) <= yearly
        AND shares_age_days <= shares AND quarter_age_days <= quarterly
    ) AS signal_count,
    count(*) FILTER (is_research_signal_eligible) - signal_count AS lost_count
FROM tried GROUP BY 1, 2
