-- uses: selected_records
WITH dates AS (
    SELECT DISTINCT rebalance_date FROM signal_snapshot WHERE rebalance_date <= DATE '2024-12-31'
    ORDER BY 1 DESC LIMIT 24
),
chosen AS (FROM selected_records WHERE rebalance_date = (SELECT max(rebalance_date) FROM dates)),
compared AS (
    SELECT ticker, row_number() OVER (
        ORDER BY ticker <> (SELECT min(ticker) FROM chosen),
            if(isfinite(composite_score), composite_score, NULL) DESC NULLS LAST, ticker
    )::INT AS compare_order
    FROM chosen QUALIFY count(*) OVER () >= 2
)
SELECT
    rebalance_date, ticker, compare_order, sector_label,
    if(isfinite(COLUMNS('^(.*_score)$')), COLUMNS('^(.*_score)$'), NULL) AS "\1",
    available_pillar_count, is_research_signal_eligible
FROM selected_records JOIN dates USING (rebalance_date) JOIN compared USING (ticker) WHERE compare_order <= 3
