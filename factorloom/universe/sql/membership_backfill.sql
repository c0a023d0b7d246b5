-- uses: first_published_lists universe_scd2_snapshot reviewed_identifiers
WITH spans AS (
    SELECT list_month, published_at, available_date AS valid_from,
        least(
            available_date + 40, DATE '2025-03-18', lead(available_date) OVER (ORDER BY available_date, list_month)
        ) AS valid_to
    FROM first_published_lists
    WHERE status = 'ok' AND list_month <= DATE '2025-03-17' AND available_date <= DATE '2025-03-17'
),
observed AS (
    SELECT upper(trim(symbol, ' ')) AS ticker, company, valid_from, valid_to, source_url
    FROM spans JOIN member_lists USING (list_month, published_at)
    WHERE valid_to > valid_from AND ticker <> ''
)
SELECT
    o.ticker, coalesce(nullif(u.cik, ''), r.cik) AS cik, o.company, o.valid_from, o.valid_to,
    'monthly_observation' AS membership_quality,
    CASE WHEN nullif(u.cik, '') IS NULL AND r.cik IS NOT NULL THEN r.identifier_quality
        WHEN u.ticker IS NULL THEN 'unmapped' ELSE 'current_mapping' END AS identifier_quality,
    o.source_url
FROM observed o
LEFT JOIN universe_scd2_snapshot u ON u.ticker = o.ticker AND u.valid_to IS NULL
LEFT JOIN reviewed_identifiers r
    ON r.ticker = o.ticker AND r.problem IS NULL AND r.valid_from <= o.valid_from AND r.valid_to >= o.valid_to
