WITH firsts AS (
    SELECT
        list_month, published_at, published_at::DATE + 1 AS available_date,
        count(nullif(trim(symbol, ' '), '')) AS member_count,
        count(DISTINCT nullif(upper(trim(symbol, ' ')), '')) AS symbol_count
    FROM member_lists l
    WHERE published_at = (SELECT min(published_at) FROM member_lists v WHERE v.list_month = l.list_month)
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN member_count < (SELECT least(90, median(member_count) * 9 / 10) FROM firsts) THEN 'too_short'
        WHEN member_count > symbol_count THEN 'repeated_symbol' ELSE 'ok' END AS status
FROM firsts
