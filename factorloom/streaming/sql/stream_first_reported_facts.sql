-- uses: first_reported_facts
SELECT * FROM first_reported_facts
