-- Every ticker on every capture, kept where it differs from the capture before.
WITH cleaned AS (SELECT upper(trim(COLUMNS(* EXCLUDE captured_at), ' ')), captured_at FROM universe_captures),
seen AS (
    SELECT DISTINCT ON (ticker, captured_at) ticker, captured_at, {'cik': cik, 'company': company} AS state
    FROM cleaned ORDER BY ticker, captured_at, cik NULLS LAST, company NULLS LAST
)
SELECT ticker, captured_at, lag(state) OVER (PARTITION BY ticker ORDER BY captured_at) AS old_state, state
FROM (SELECT DISTINCT ticker, unnest((SELECT list(DISTINCT captured_at) FROM seen)) AS captured_at FROM seen)
LEFT JOIN seen USING (ticker, captured_at)
QUALIFY state IS DISTINCT FROM old_state
