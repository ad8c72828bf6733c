-- Inputs with nulls replaced by the market's training medians.
-- uses: feature_table, holdout_split
WITH cells AS (
    SELECT market_id, date, role, unnest(inputs) AS value, generate_subscripts(inputs, 1) AS place
    FROM (
        SELECT *, [
            temperature_2m_mean, precipitation_sum, relative_humidity_2m_mean,
            price_basil, price_cabbage, price_garlic, price_long_bean, price_mango
        ] || lag_values || rolling_values AS inputs
        FROM feature_table
        JOIN holdout_split USING (market_id, date)
    )
), medians AS (
    SELECT market_id, place, median(value) AS middle FROM cells WHERE role = 'train' GROUP BY ALL
), imputed AS (
    SELECT market_id, date, role, list(if(middle IS NULL, NULL, coalesce(value, middle)) ORDER BY place) AS inputs
    FROM cells
    JOIN medians USING (market_id, place)
    GROUP BY ALL
)
SELECT
    market_id, date, role,
    inputs[1] AS temperature_2m_mean,
    inputs[2] AS precipitation_sum,
    inputs[3] AS relative_humidity_2m_mean,
    inputs[4] AS price_basil,
    inputs[5] AS price_cabbage,
    inputs[6] AS price_garlic,
    inputs[7] AS price_long_bean,
    inputs[8] AS price_mango,
    missing_flags, inputs[9:40] AS lag_values, inputs[41:64] AS rolling_values, calendar_values
FROM imputed
JOIN feature_table USING (market_id, date)
