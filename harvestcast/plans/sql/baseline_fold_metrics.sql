-- The errors of both baselines per fold and target, and overall.
-- uses: baseline_forecasts
WITH errors AS (
    SELECT
        market_id, fold, model, target,
        avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ** 2)) AS rmse
    FROM baseline_forecasts UNPIVOT (forecast FOR model IN (persistence, seasonal_naive))
    GROUP BY ALL
), sizes AS (
    SELECT
        market_id, fold,
        count(*) FILTER (role = 'train') AS train_rows, count(*) FILTER (role = 'validation') AS validation_rows
    FROM walk_forward_splits
    GROUP BY ALL
)
SELECT market_id, fold, model, target, train_rows, validation_rows, mae, rmse
FROM (
    SELECT * FROM errors
    UNION ALL SELECT market_id, fold, model, 'overall', avg(mae), avg(rmse) FROM errors GROUP BY ALL
)
JOIN sizes USING (market_id, fold)
