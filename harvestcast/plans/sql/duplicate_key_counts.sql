-- Repeated keys and repeated rows per market and history table.
SELECT
    dataset, market_id, count(*) AS row_count, count(*) - count(day_key) AS null_key_rows,
    count(DISTINCT day_key) AS distinct_keys, count(day_key) - count(DISTINCT day_key) AS duplicate_rows,
    max(key_rows) AS max_rows_per_key, count(*) - count(DISTINCT id) AS repeated_rows
FROM (
    SELECT *, count(day_key) OVER (PARTITION BY dataset, market_id, day_key) AS key_rows
    FROM (
        SELECT 'price_history' AS dataset, market_id, quote_id AS id, obs_date::TEXT || product_id AS day_key
        FROM price_history
        UNION ALL SELECT 'weather_history', market_id, reading_id, obs_date::TEXT FROM weather_history
    )
)
GROUP BY ALL
