-- uses: research_sample reporting_scope
SELECT s.*, r.reporting_scope FROM research_sample s JOIN reporting_scope r USING (rebalance_date, ticker)
