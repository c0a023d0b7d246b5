-- uses: membership_timeline
SELECT * REPLACE (nullif(cik, '') AS cik) FROM membership_timeline
WHERE membership_quality IN ('effective', 'monthly_observation', 'live_observation')
