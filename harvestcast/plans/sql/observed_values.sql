-- The value of each series on the days that have a price or a weather row.
-- uses: current_prices, current_weather
SELECT market_id, 'price_' || product_key AS series, date, arg_max(price_mid, product_id) AS raw_value
FROM current_prices
WHERE product_key IS NOT NULL AND price_mid IS NOT NULL
GROUP BY ALL
UNION ALL SELECT market_id, 'temperature_2m_mean', date, temperature_2m_mean FROM current_weather
UNION ALL SELECT market_id, 'precipitation_sum', date, precipitation_sum FROM current_weather
UNION ALL SELECT market_id, 'relative_humidity_2m_mean', date, relative_humidity_2m_mean FROM current_weather
