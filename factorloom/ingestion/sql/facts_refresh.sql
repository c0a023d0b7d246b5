-- uses: flatten_company_facts
SELECT *, 'stored' AS origin FROM company_facts WHERE cik NOT IN (SELECT cik FROM flatten_company_facts)
UNION ALL
SELECT *, 'document' FROM flatten_company_facts
