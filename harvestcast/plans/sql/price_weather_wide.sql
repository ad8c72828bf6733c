-- Weather and tracked prices side by side.
-- uses: observed_values
SELECT
    market_id, date,
    max(raw_value) FILTER (series = 'temperature_2m_mean') AS temperature_2m_mean,
    max(raw_value) FILTER (series = 'precipitation_sum') AS precipitation_sum,
    max(raw_value) FILTER (series = 'relative_humidity_2m_mean') AS relative_humidity_2m_mean,
    max(raw_value) FILTER (series = 'price_basil') AS price_basil,
    max(raw_value) FILTER (series = 'price_cabbage') AS price_cabbage,
    max(raw_value) FILTER (series = 'price_garlic') AS price_garlic,
    max(raw_value) FILTER (series = 'price_long_bean') AS price_long_bean,
    max(raw_value) FILTER (series = 'price_mango') AS price_mango
FROM observed_values
GROUP BY ALL
