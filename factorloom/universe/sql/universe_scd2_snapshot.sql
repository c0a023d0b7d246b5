-- uses: capture_changes
SELECT ticker, state.company, state.cik, captured_at AS valid_from,
    lead(captured_at) OVER (PARTITION BY ticker ORDER BY captured_at) AS valid_to
FROM capture_changes QUALIFY state IS NOT NULL
