-- uses: membership_timeline
WITH sound AS (SELECT * FROM membership_timeline WHERE valid_from < coalesce(valid_to, 'infinity')),
checked AS (
    SELECT ticker, valid_from, valid_to, membership_quality,
        CASE WHEN valid_from IS NULL THEN 'missing_start'
            WHEN valid_to <= valid_from THEN 'empty_window'
            WHEN (SELECT count(*) FROM sound o WHERE o.ticker = w.ticker AND o.valid_from = w.valid_from) > 1
                THEN 'repeated_start'
            WHEN EXISTS (
                FROM sound o WHERE o.ticker = w.ticker AND o.valid_from < w.valid_from
                    AND coalesce(o.valid_to, 'infinity') > w.valid_from
            ) THEN 'overlap' END AS problem
    FROM membership_timeline w
)
SELECT * FROM checked WHERE problem IS NOT NULL
