-- uses: forward_returns
SELECT * FROM forward_returns WHERE horizon_months = 1 AND quintile IS NOT NULL
