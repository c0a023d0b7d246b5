WITH trimmed AS (SELECT trim(COLUMNS(*), ' ') FROM price_downloads),
parsed AS (
    SELECT
        upper(ticker) AS ticker,
        CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(trade_date AS DATE) END AS day,
        CASE WHEN regexp_full_match(volume, '[+-]?\d+') THEN TRY_CAST(volume AS BIGINT) END AS traded,
        [
            CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(x AS DOUBLE))
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [open_price, high_price, low_price, close_price, vendor_adj_close, dividend, split_ratio]
        ] AS numbers,
        list_count([
            trade_date, volume, open_price, high_price, low_price, close_price, vendor_adj_close, dividend, split_ratio
        ]) AS given
    FROM trimmed
)
SELECT
    ticker, day AS trade_date,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
    numbers[5] AS vendor_adj_close, traded AS volume, numbers[6] AS dividend, numbers[7] AS split_ratio,
    (given - list_count(numbers) - (day IS NOT NULL)::INT - (traded IS NOT NULL)::INT)::INT AS bad_field_count
FROM parsed
