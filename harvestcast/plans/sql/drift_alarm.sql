-- The alarm's state in every five-minute period that has points.
-- uses: error_points
SELECT
    *, lag(state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY market_id ORDER BY period_start) AS previous_state,
    state = 'ALARM' AND previous_state <> 'ALARM' AS retrain_signal
FROM (
    SELECT
        market_id, time_bucket(INTERVAL 5 MINUTE, measured) AS period_start, count(*) AS point_count,
        avg(metric_value) AS mean_value, if(avg(metric_value) > 12, 'ALARM', 'OK') AS state
    FROM error_points
    GROUP BY ALL
)
