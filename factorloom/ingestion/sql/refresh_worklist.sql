-- uses: universe_scd2_snapshot sector_refresh
WITH present AS (
    SELECT ticker, nullif(cik, '') AS cik, 'current' AS origin FROM universe_scd2_snapshot WHERE valid_to IS NULL
),
former AS (
    SELECT DISTINCT ON (ticker) ticker, nullif(cik, ''), 'history'
    FROM membership_history WHERE ticker <> '' AND ticker NOT IN (SELECT ticker FROM present)
    ORDER BY ticker, valid_from DESC NULLS LAST, nullif(cik, '') NULLS LAST
)
SELECT
    *,
    ticker NOT IN (SELECT ticker FROM sector_refresh) AS needs_sector,
    ticker NOT IN (SELECT ticker FROM refresh_marks WHERE last_updated = DATE '2025-03-17') AS is_due
FROM (FROM present UNION ALL FROM former)
