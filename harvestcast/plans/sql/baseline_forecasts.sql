-- Persistence and seasonal naive forecasts of the validation days.
-- uses: walk_forward_splits
SELECT market_id, date, target, fold, actual, persistence, coalesce(season_back, persistence) AS seasonal_naive
FROM (
    SELECT *, lag(actual) OVER by_day AS persistence, lag(actual, 7) OVER by_day AS season_back
    FROM target_values
    JOIN labelled_days USING (market_id, date)
    WINDOW by_day AS (PARTITION BY market_id, target ORDER BY date)
)
JOIN walk_forward_splits USING (market_id, date)
WHERE role = 'validation'
