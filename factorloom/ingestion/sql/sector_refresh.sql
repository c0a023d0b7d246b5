-- uses: sector_refresh_gate
WITH cleaned AS (SELECT upper(trim(COLUMNS(* EXCLUDE fetched_at), ' ')), fetched_at FROM sector_fetches)
SELECT DISTINCT ON (ticker) ticker, sector, industry, run_date
FROM cleaned JOIN sector_refresh_gate ON run_date = fetched_at::DATE
WHERE written AND sector IS NOT NULL
ORDER BY ticker, fetched_at DESC, sector, industry NULLS LAST
