WITH entries AS MATERIALIZED (
    SELECT
        row_number() OVER () AS entry,
        nullif(ticker, '') AS ticker,
        CASE WHEN regexp_full_match(cik, '\d+') THEN regexp_replace(cik, '^0+(.)', '\1') ELSE nullif(cik, '') END AS cik,
        nullif(company, '') AS company, valid_from, valid_to,
        nullif(source_url, '') AS source_url, nullif(identifier_quality, '') AS identifier_quality,
        CASE WHEN (r.ticker <> '' AND regexp_full_match(r.cik, '\d+')) IS NOT TRUE THEN 'bad_identifier'
            WHEN (valid_to > valid_from) IS NOT TRUE THEN 'bad_window'
            WHEN starts_with(r.source_url, 'https://') IS NOT TRUE THEN 'bad_source' END AS fault
    FROM identifier_registry r
)
SELECT * EXCLUDE (entry, fault),
    coalesce(fault, (
        SELECT any_value('overlap') FROM entries o
        WHERE o.fault IS NULL AND o.entry <> e.entry AND o.ticker = e.ticker
            AND o.valid_from < e.valid_to AND e.valid_from < o.valid_to
    )) AS problem
FROM entries e
