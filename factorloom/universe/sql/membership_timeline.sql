-- uses: universe_scd2_snapshot
WITH live AS (
    SELECT ticker, cik, company,
        greatest(valid_from::DATE + 1, (SELECT max(valid_to) FROM membership_history)) AS starts,
        valid_to::DATE + 1 AS ends
    FROM universe_scd2_snapshot
)
SELECT * EXCLUDE (source_url) REPLACE (nullif(cik, '') AS cik) FROM membership_history
UNION ALL
SELECT *, 'live_observation', 'current_mapping' FROM live WHERE (ends <= starts) IS NOT TRUE
