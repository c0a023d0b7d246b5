-- uses: research_sample
WITH checks AS (
    SELECT
        count(*) AS "rows",
        (SELECT count(*) FROM (SELECT 1 FROM research_sample GROUP BY rebalance_date, ticker HAVING count(*) > 1))
            AS duplicate_keys,
        count(*) - count(cik) AS missing_cik_rows,
        count(*) - count(sector) AS missing_sector_rows,
        count(*) - count(signal_price) AS missing_signal_price_rows,
        count(*) FILTER (is_research_signal_eligible) AS research_signal_rows
    FROM research_sample
),
latest AS (
    SELECT fcf_status AS fcf, sbc_status AS sbc, growth_status AS growth, quality_status AS quality
    FROM research_sample WHERE rebalance_date = (SELECT max(rebalance_date) FROM research_sample)
)
SELECT 'checks' AS section, * FROM (UNPIVOT checks ON COLUMNS(*) INTO NAME item VALUE row_count)
UNION ALL SELECT 'membership', membership_quality, count(*) FROM research_sample GROUP BY 2
UNION ALL SELECT factor, status, count(*) FROM (UNPIVOT latest ON COLUMNS(*) INTO NAME factor VALUE status) GROUP BY 1, 2
