-- uses: first_reported_facts
SELECT * EXCLUDE (is_annual) FROM first_reported_facts WHERE is_annual
