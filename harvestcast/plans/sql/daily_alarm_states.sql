-- The state of the two-days-out-of-two alarm on every day.
-- uses: error_points
WITH means AS (
    SELECT market_id, measured::DATE AS date, count(*) AS points, avg(metric_value) AS mean_value
    FROM error_points
    GROUP BY ALL
), days AS (
    SELECT market_id, date, coalesce(points, 0) AS point_count, mean_value, (mean_value > 12) IS TRUE AS breaching
    FROM (
        SELECT market_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM means
        GROUP BY market_id
    )
    LEFT JOIN means USING (market_id, date)
)
SELECT
    *, if(breaching AND lag(breaching, 1, false) OVER by_day, 'ALARM', 'OK') AS state,
    state = 'ALARM' AND NOT lag(breaching, 2, false) OVER by_day AS retrain_signal
FROM days
WINDOW by_day AS (PARTITION BY market_id ORDER BY date)
