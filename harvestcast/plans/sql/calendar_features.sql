-- The calendar inputs of every market's days.
-- uses: market_days
SELECT
    market_id, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day_of_month,
    (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year, dayofyear(date)::INT AS day_of_year,
    quarter(date)::INT AS quarter, (isodow(date) > 5)::TINYINT AS is_weekend
FROM market_days
