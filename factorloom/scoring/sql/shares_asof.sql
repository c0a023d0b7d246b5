-- uses: known_facts staged_prices
WITH newest AS (
    SELECT DISTINCT ON (rebalance_date, ticker) * FROM known_facts
    WHERE kind = 'share count' AND age BETWEEN 0 AND 400
    ORDER BY age, available_date DESC, starts_with(metric_tag, 'dei:')
),
counted AS (
    SELECT
        rebalance_date, ticker, metric_value AS reported_shares, period_end AS shares_date,
        metric_tag AS shares_source_tag,
        (
            SELECT coalesce(product(split_ratio), 1) FROM staged_prices p
            WHERE p.ticker = g.ticker AND split_ratio > 0 AND trade_date BETWEEN period_end + 1 AND g.rebalance_date
        ) AS split_factor,
        count(cik) OVER (PARTITION BY rebalance_date, cik) AS issuer_ticker_count
    FROM rebalance_grid g LEFT JOIN newest USING (rebalance_date, ticker)
)
SELECT * EXCLUDE (issuer_ticker_count), reported_shares * split_factor AS shares_outstanding, issuer_ticker_count
FROM counted
