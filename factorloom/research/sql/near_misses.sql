-- What each grid row knows that is close to a usable input.
-- uses: known_facts
SELECT
    rebalance_date, ticker,
    list(metric_tag) FILTER (kind = 'year' AND age BETWEEN 0 AND 550) AS fresh_tags,
    bool_or(kind = 'share count' AND age > 400) AS has_old_shares,
    bool_or(kind = 'quarter' AND metric_tag = 'NetIncomeLoss' AND age > 200) AS has_old_quarter
FROM known_facts GROUP BY 1, 2
