-- uses: flatten_company_facts
WITH issuers AS (
    SELECT DISTINCT regexp_replace(cik, '^0+(.)', '\1') AS cik
    FROM membership_history WHERE regexp_full_match(cik, '\d+')
),
documents AS (SELECT cik, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM fact_documents),
checked AS (
    SELECT cik, body,
        CASE WHEN fetched_at IS NULL THEN 'no_document'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN regexp_replace(body ->> 'cik', '^0+(.)', '\1') IS DISTINCT FROM cik THEN 'id_mismatch' END AS failure,
        (SELECT count(*) FROM flatten_company_facts f WHERE f.cik = issuers.cik) AS fact_count
    FROM issuers LEFT JOIN documents USING (cik)
)
SELECT
    cik, CASE WHEN fact_count > 0 THEN 'refreshed' ELSE 'unsupported_taxonomy_or_forms' END AS status, failure,
    body ->> 'entityName' AS entity_name,
    coalesce(array_to_string(list_sort(json_keys(body, '$.facts')), ','), '') AS namespaces,
    fact_count
FROM checked WHERE failure IS NULL
UNION ALL
SELECT cik, 'failed', failure, NULL, NULL, NULL FROM checked WHERE failure IS NOT NULL
