-- The price observed a day and a week later.
-- uses: daily_series
SELECT
    today.market_id, today.series, today.date, horizon_days,
    today.date + horizon_days AS target_date, later.raw_value AS target_value
FROM (SELECT *, unnest([1, 7]) AS horizon_days FROM daily_series WHERE starts_with(series, 'price_')) today
LEFT JOIN daily_series later
    ON later.market_id = today.market_id AND later.series = today.series AND later.date = today.date + horizon_days
