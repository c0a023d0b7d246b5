-- uses: fcf_ratios annual_revenue_asof
WITH first_balances AS (
    SELECT DISTINCT ON (1, 2, 3) upper(trim(cik, ' ')) AS cik, trim(metric_tag, ' ') AS tag, period_end AS balance_date,
        metric_value, filing_date
    FROM balance_facts
    WHERE isfinite(metric_value) AND form_type IN ('10-K', '10-Q', '20-F', '40-F')
        AND upper(trim(unit_name, ' ')) = 'USD' AND period_start IS NULL
    ORDER BY filing_date, form_type, metric_value
),
sheets AS (
    SELECT rebalance_date, ticker, balance_date,
        max(metric_value) FILTER (tag = 'CashAndCashEquivalentsAtCarryingValue') AS cash,
        list(metric_value) FILTER (tag IN ('LongTermDebtNoncurrent', 'DebtCurrent')) AS debts
    FROM rebalance_grid JOIN first_balances USING (cik)
    WHERE filing_date < rebalance_date AND rebalance_date - balance_date BETWEEN 0 AND 550 GROUP BY ALL
),
balances AS (
    SELECT DISTINCT ON (rebalance_date, ticker) * FROM sheets WHERE cash IS NOT NULL ORDER BY balance_date DESC
)
SELECT
    rebalance_date, ticker, sector, market_cap, if(list_min(debts) >= 0, list_sum(debts), NULL) AS debt, cash,
    balance_date, if(cash >= 0, market_cap + debt - cash, NULL) AS enterprise_value, revenue, r.period_end,
    if(revenue > 0, enterprise_value / revenue, NULL) AS ev_sales_raw
FROM fcf_ratios JOIN annual_revenue_asof r USING (rebalance_date, ticker)
LEFT JOIN balances USING (rebalance_date, ticker)
