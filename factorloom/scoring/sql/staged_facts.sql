SELECT * REPLACE (
    upper(trim(cik, ' ')) AS cik, trim(metric_tag, ' ') AS metric_tag, upper(trim(unit_name, ' ')) AS unit_name
)
FROM company_facts WHERE isfinite(metric_value) AND form_type IN ('10-K', '10-Q', '20-F', '40-F')
