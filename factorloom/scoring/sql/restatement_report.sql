-- uses: staged_facts
SELECT
    cik, metric_tag, unit_name, period_start, period_end,
    min(filing_date) AS first_filing_date, max(filing_date) AS last_filing_date,
    first(metric_value ORDER BY filing_date, form_type, metric_value) AS original_value,
    first(metric_value ORDER BY filing_date DESC, form_type, metric_value) AS restated_value,
    count(DISTINCT filing_date) AS filing_days,
    (restated_value - original_value) / nullif(abs(original_value), 0) AS relative_change
FROM staged_facts GROUP BY 1, 2, 3, 4, 5 HAVING restated_value <> original_value
