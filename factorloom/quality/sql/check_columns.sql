WITH gaps AS (
    SELECT 'daily_prices' AS table_name, unnest(['ticker', 'trade_date']) AS column_name, count(*) AS row_count,
        unnest([count(ticker), count(trade_date)]) AS filled
    FROM daily_prices
    UNION ALL
    SELECT 'company_facts', unnest(['cik', 'filing_date', 'period_end']), count(*),
        unnest([count(cik), count(filing_date), count(period_end)])
    FROM company_facts
    UNION ALL
    SELECT 'universe_captures', unnest(['ticker', 'cik']), count(*), unnest([count(ticker), count(cik)])
    FROM universe_captures
    UNION ALL
    SELECT 'sector_fetches', unnest(['ticker', 'sector']), count(*), unnest([count(ticker), count(sector)])
    FROM sector_fetches
    UNION ALL
    SELECT 'membership_history', unnest(['ticker', 'valid_from', 'valid_to', 'source_url']), count(*),
        unnest([count(ticker), count(valid_from), count(valid_to), count(source_url)])
    FROM membership_history
    UNION ALL
    SELECT 'signal_snapshot',
        unnest([
            'ticker', 'rebalance_date', 'membership_quality', 'identifier_quality',
            'available_pillar_count', 'is_score_eligible'
        ]),
        count(*),
        unnest([
            count(ticker), count(rebalance_date), count(membership_quality), count(identifier_quality),
            count(available_pillar_count), count(is_score_eligible)
        ])
    FROM signal_snapshot
)
SELECT table_name, column_name, 'not_null' AS rule_name, row_count, row_count - filled AS violation_count FROM gaps
UNION ALL
SELECT 'company_facts', 'form_type', 'accepted_values', count(*),
    count(*) FILTER (form_type NOT IN ('10-K', '10-Q', '20-F', '40-F'))
FROM company_facts
UNION ALL
SELECT 'membership_history', 'membership_quality', 'accepted_values', count(*),
    count(*) FILTER (membership_quality NOT IN ('effective', 'monthly_observation'))
FROM membership_history
