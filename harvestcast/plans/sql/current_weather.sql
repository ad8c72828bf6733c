-- The valid weather reading per market and day.
SELECT
    market_id, obs_date AS date,
    if(isfinite(temperature_2m_mean), temperature_2m_mean, NULL) AS temperature_2m_mean,
    if(isfinite(precipitation_sum), precipitation_sum, NULL) AS precipitation_sum,
    if(isfinite(relative_humidity_2m_mean), relative_humidity_2m_mean, NULL) AS relative_humidity_2m_mean,
    count(*) OVER (PARTITION BY market_id, obs_date) AS source_record_count,
    make_timestamp(epoch_us(w.fetched_at_utc)) AS fetched_at_utc
FROM weather_history w
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, obs_date ORDER BY w.fetched_at_utc DESC NULLS FIRST, reading_id DESC
) = 1
