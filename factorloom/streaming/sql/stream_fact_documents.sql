-- uses: flatten_company_facts
SELECT cik, metric_tag, count(*) AS fact_count, min(filing_date) AS first_filing_date,
    max(filing_date) AS last_filing_date, max(period_end) AS last_period_end
FROM flatten_company_facts GROUP BY 1, 2
