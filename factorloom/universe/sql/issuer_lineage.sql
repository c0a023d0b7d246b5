WITH RECURSIVE links AS (
    SELECT DISTINCT
        upper(trim(ticker, ' ')) AS ticker,
        CASE WHEN regexp_full_match(cik, ' *\d+ *') THEN ltrim(trim(cik, ' '), '0') END AS cik
    FROM (
        SELECT ticker, cik FROM membership_history
        UNION SELECT ticker, cik FROM identifier_registry
        UNION SELECT ticker, cik FROM universe_captures
    )
    WHERE trim(ticker, ' ') <> ''
),
relatives(ticker, kin) AS (
    SELECT ticker, ticker FROM links
    UNION
    SELECT r.ticker, b.ticker FROM relatives r JOIN links a ON a.ticker = r.kin JOIN links b ON b.cik = a.cik
)
SELECT r.ticker, min(kin) AS family_id, count(DISTINCT kin) AS ticker_count, count(DISTINCT cik) AS issuer_count
FROM relatives r JOIN links ON links.ticker = kin GROUP BY r.ticker
