-- uses: reviewed_identifiers
WITH members AS (
    SELECT upper(trim(symbol, ' ')) AS ticker, min(company) AS company
    FROM member_lists
    WHERE published_at = (SELECT max(published_at) FROM member_lists) AND trim(symbol, ' ') <> ''
    GROUP BY 1
),
listed AS (SELECT DISTINCT ON (ticker) * FROM issuer_directory ORDER BY ticker, entry_no DESC)
SELECT ticker, title AS company, cik_str::VARCHAR AS cik, 'directory' AS cik_source
FROM members JOIN listed USING (ticker)
UNION ALL
SELECT m.ticker, m.company, r.cik, CASE WHEN r.cik IS NULL THEN 'none' ELSE 'registry' END
FROM members m
LEFT JOIN reviewed_identifiers r
    ON r.ticker = m.ticker AND problem IS NULL AND valid_from <= DATE '2025-03-17' AND valid_to > DATE '2025-03-17'
WHERE m.ticker NOT IN (SELECT ticker FROM listed)
