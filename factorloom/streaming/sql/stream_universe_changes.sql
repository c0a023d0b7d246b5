-- uses: capture_changes
SELECT
    ticker, captured_at AS changed_at,
    CASE WHEN old_state IS NULL THEN 'joined' WHEN state IS NULL THEN 'left' ELSE 'changed' END AS change_type,
    old_state.cik AS old_cik, old_state.company AS old_company, state.cik AS new_cik, state.company AS new_company
FROM capture_changes
