-- Every day of every market's calendar.
-- uses: observed_values
SELECT market_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
FROM (SELECT market_id, min(date) AS first_day, max(date) AS last_day FROM observed_values GROUP BY ALL)
