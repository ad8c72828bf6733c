-- The valid price per market, product and day.
SELECT
    market_id, product_id, obs_date AS date, product_key, low AS price_min, high AS price_max,
    list_avg([low, high]) AS price_mid, high - low AS price_spread,
    count(*) OVER (PARTITION BY market_id, product_id, obs_date) AS source_record_count,
    make_timestamp(epoch_us(fetched)) AS fetched_at_utc
FROM (
    SELECT
        quote_id, market_id, product_id, obs_date, product_key, fetched_at_utc AS fetched,
        if(isfinite(price_min), price_min, NULL) AS low,
        if(isfinite(price_max), price_max, NULL) AS high
    FROM price_history
    WHERE product_id IS NOT NULL AND obs_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY market_id, product_id, obs_date ORDER BY fetched DESC NULLS FIRST, quote_id DESC
) = 1
