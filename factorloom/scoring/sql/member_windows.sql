SELECT * REPLACE (nullif(cik, '') AS cik) FROM membership_history WHERE membership_quality = 'effective'
