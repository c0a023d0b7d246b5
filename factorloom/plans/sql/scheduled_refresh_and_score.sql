-- uses: member_windows=observed_member_windows research_sample
SELECT
    rebalance_date, count(*) AS universe_count, count(*) FILTER (membership_quality <> 'effective') AS observed_count,
    count(composite_score) AS composite_count, count(*) FILTER (is_research_signal_eligible) AS research_signal_count
FROM research_sample WHERE EXISTS (FROM research_sample WHERE is_research_signal_eligible) GROUP BY 1
