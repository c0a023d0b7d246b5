-- uses: refresh_worklist price_truncation_guard flatten_company_facts
WITH loads AS (
    SELECT
        ticker, cik,
        ticker IN (SELECT ticker FROM price_truncation_guard WHERE status = 'accepted') AS prices_loaded,
        (cik IN (SELECT cik FROM flatten_company_facts)) IS TRUE AS facts_loaded
    FROM refresh_worklist WHERE is_due
)
SELECT ticker, cik, if(prices_loaded AND facts_loaded, 'marked', 'failed') AS outcome, prices_loaded, facts_loaded,
    if(outcome = 'marked', DATE '2025-03-17', m.last_updated) AS last_updated
FROM loads LEFT JOIN refresh_marks m USING (ticker)
UNION ALL
SELECT ticker, cik, 'skipped', NULL, NULL, DATE '2025-03-17' FROM refresh_worklist WHERE NOT is_due
