-- The errors of both baselines on three stretches of 28 days, which end on the newest labelled day of any market.
-- uses: labelled_days
WITH folds AS (
    SELECT fold::INT AS fold, last_day - (28 * (4 - fold) - 1)::INT AS validation_start
    FROM (SELECT max(date) AS last_day, unnest([1, 2, 3]) AS fold FROM labelled_days)
), sizes AS (
    SELECT
        market_id, fold, validation_start,
        count(*) FILTER (date < validation_start) AS train_rows,
        count(*) FILTER (date >= validation_start) AS validation_rows
    FROM labelled_days
    JOIN folds ON date < validation_start + 28
    GROUP BY ALL
    HAVING train_rows >= 30 AND validation_rows > 0
), known AS (
    SELECT market_id, date, target, actual, lag(actual) OVER (PARTITION BY market_id, target ORDER BY date) AS persistence
    FROM target_values
    JOIN labelled_days USING (market_id, date)
), naive AS (
    SELECT known.*, fold, coalesce(week_back, persistence) AS seasonal_naive
    FROM known
    LEFT JOIN (SELECT market_id, target, date + 7 AS date, actual AS week_back FROM known) USING (market_id, target, date)
    JOIN folds ON known.date BETWEEN validation_start AND validation_start + 27
), errors AS (
    SELECT
        market_id, fold, model, target,
        avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ** 2)) AS rmse
    FROM naive UNPIVOT (forecast FOR model IN (persistence, seasonal_naive))
    GROUP BY ALL
)
SELECT market_id, fold, validation_start, model, target, train_rows, validation_rows, mae, rmse
FROM (
    SELECT * FROM errors
    UNION ALL SELECT market_id, fold, model, 'overall', avg(mae), avg(rmse) FROM errors GROUP BY ALL
)
JOIN sizes USING (market_id, fold)
