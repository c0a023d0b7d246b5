WITH entries AS MATERIALIZED (
    SELECT
        row_number() OVER () AS entry,
        nullif(ticker, '') AS ticker, nullif(cik, '') AS cik, nullif(company, '') AS company, valid_from, valid_to,
        nullif(membership_quality, '') AS membership_quality, nullif(identifier_quality, '') AS identifier_quality,
        nullif(source_url, '') AS source_url,
        CASE WHEN (h.ticker <> '') IS NOT TRUE THEN 'missing_ticker'
            WHEN (valid_to > valid_from) IS NOT TRUE THEN 'bad_window'
            WHEN starts_with(h.source_url, 'https://') IS NOT TRUE THEN 'bad_source'
            WHEN (h.membership_quality IN ('effective', 'monthly_observation')) IS NOT TRUE THEN 'bad_label' END AS fault
    FROM membership_history h
)
SELECT * EXCLUDE (entry, fault),
    coalesce(fault, (
        SELECT min(CASE WHEN o.valid_from = e.valid_from THEN 'duplicate_start' ELSE 'overlap' END) FROM entries o
        WHERE o.fault IS NULL AND o.entry <> e.entry AND o.ticker = e.ticker
            AND o.valid_from < e.valid_to AND e.valid_from < o.valid_to
    )) AS problem
FROM entries e
