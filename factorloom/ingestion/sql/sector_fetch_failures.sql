SELECT fetched_at::DATE AS run_date, upper(trim(ticker, ' ')) AS ticker, count(*) AS attempts
FROM sector_fetches GROUP BY 1, 2 HAVING bool_and(sector IS NULL)
