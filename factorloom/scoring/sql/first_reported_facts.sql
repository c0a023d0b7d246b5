-- uses: staged_facts
SELECT DISTINCT ON (cik, metric_tag, unit_name, period_start, period_end)
    *, filing_date + 1 AS available_date, period_end - period_start AS duration_days,
    (unit_name = 'USD' AND duration_days BETWEEN 330 AND 400) IS TRUE AS is_annual
FROM staged_facts ORDER BY filing_date, form_type, metric_value, fy NULLS LAST, fp NULLS LAST
