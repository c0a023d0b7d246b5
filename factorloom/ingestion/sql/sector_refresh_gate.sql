SELECT
    fetched_at::DATE AS run_date,
    count(DISTINCT upper(trim(ticker, ' '))) AS requested_count,
    count(DISTINCT upper(trim(ticker, ' '))) FILTER (sector IS NOT NULL) AS fetched_count,
    requested_count - fetched_count AS failed_count,
    10 * failed_count <= requested_count AS written,
    failed_count = 0 AS complete
FROM sector_fetches GROUP BY 1
