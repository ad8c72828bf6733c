-- The wide feature table, with derived inputs packed into arrays.
-- uses: base_features, calendar_features
SELECT
    market_id, date,
    max(filled_value) FILTER (series = 'temperature_2m_mean') AS temperature_2m_mean,
    max(filled_value) FILTER (series = 'precipitation_sum') AS precipitation_sum,
    max(filled_value) FILTER (series = 'relative_humidity_2m_mean') AS relative_humidity_2m_mean,
    max(filled_value) FILTER (series = 'price_basil') AS price_basil,
    max(filled_value) FILTER (series = 'price_cabbage') AS price_cabbage,
    max(filled_value) FILTER (series = 'price_garlic') AS price_garlic,
    max(filled_value) FILTER (series = 'price_long_bean') AS price_long_bean,
    max(filled_value) FILTER (series = 'price_mango') AS price_mango,
    list(was_missing::INT ORDER BY place) AS missing_flags,
    flatten(list([lag_1, lag_7, lag_14, lag_28] ORDER BY place)) AS lag_values,
    flatten(list([rolling_mean_3, rolling_mean_7, rolling_mean_14] ORDER BY place)) AS rolling_values,
    first([year, month, day_of_month, day_of_week, week_of_year, day_of_year, quarter, is_weekend]) AS calendar_values,
    max(target_value) FILTER (series = 'price_basil') AS target_next_day_price_basil,
    max(target_value) FILTER (series = 'price_cabbage') AS target_next_day_price_cabbage,
    max(target_value) FILTER (series = 'price_garlic') AS target_next_day_price_garlic,
    max(target_value) FILTER (series = 'price_long_bean') AS target_next_day_price_long_bean,
    max(target_value) FILTER (series = 'price_mango') AS target_next_day_price_mango
FROM base_features
JOIN calendar_features USING (market_id, date)
GROUP BY market_id, date
