WITH namespaces AS (
    SELECT cik, unnest(map_entries(json_transform(body -> 'facts', '"MAP(VARCHAR, JSON)"'))) AS namespace
    FROM (SELECT cik, CASE WHEN json_valid(body) THEN body END AS body FROM fact_documents)
),
tags AS (
    SELECT cik, namespace.key AS namespace,
        unnest(map_entries(json_transform(namespace.value, '"MAP(VARCHAR, JSON)"'))) AS tag
    FROM namespaces
),
units AS (
    SELECT cik, CASE namespace WHEN 'dei' THEN 'dei:' ELSE '' END || tag.key AS metric_tag,
        unnest(map_entries(json_transform(tag.value -> 'units', '"MAP(VARCHAR, JSON[])"'))) AS unit
    FROM tags
    WHERE (namespace = 'dei' AND tag.key = 'EntityCommonStockSharesOutstanding')
        OR (namespace = 'us-gaap' AND tag.key IN (
            'Assets', 'Liabilities', 'NetIncomeLoss', 'Revenues', 'SalesRevenueNet', 'EarningsPerShareBasic',
            'CommonStockSharesOutstanding', 'ShareBasedCompensation', 'AllocatedShareBasedCompensationExpense',
            'NetCashProvidedByUsedInOperatingActivities',
            'NetCashProvidedByUsedInOperatingActivitiesContinuingOperations',
            'PaymentsToAcquirePropertyPlantAndEquipment', 'PaymentsToAcquireProductiveAssets',
            'RevenueFromContractWithCustomerExcludingAssessedTax', 'RevenueFromContractWithCustomerIncludingAssessedTax'
        ))
),
facts AS (SELECT cik, metric_tag, unit.key AS unit_name, unnest(unit.value) AS fact FROM units),
typed AS (
    SELECT
        *,
        TRY_CAST(fact ->> 'val' AS DOUBLE) AS metric_value,
        CASE WHEN regexp_full_match(fact ->> 'fy', '[+-]?\d+') THEN TRY_CAST(fact ->> 'fy' AS BIGINT) END AS fy,
        [
            CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d') THEN TRY_CAST(x AS DATE) END
            FOR x IN json_extract_string(fact, ['start', 'end', 'filed'])
        ] AS dates
    FROM facts
)
SELECT
    cik, metric_tag, metric_value, unit_name, fact ->> 'form' AS form_type, fy, fact ->> 'fp' AS fp,
    dates[1] AS period_start, dates[2] AS period_end, dates[3] AS filing_date
FROM typed
WHERE form_type IN ('10-K', '10-Q', '20-F', '40-F')
    AND isfinite(metric_value) AND period_end IS NOT NULL AND filing_date IS NOT NULL
    AND (period_start IS NULL) = ((fact ->> 'start') IS NULL)
    AND (fy IS NULL) = ((fact ->> 'fy') IS NULL)
    AND coalesce(json_type(fact, '$.fp'), 'NULL') IN ('VARCHAR', 'NULL')
