-- Production errors against those of repeating the day's price.
-- uses: compared_forecasts, forward_fill
SELECT
    market_id, target, count(*) AS day_count,
    avg(abs(actual - pred)) AS model_mae, sqrt(avg((actual - pred) ** 2)) AS model_rmse,
    avg(abs(actual - filled_value)) AS naive_mae, sqrt(avg((actual - filled_value) ** 2)) AS naive_rmse,
    round(model_mae, 9) < round(naive_mae, 9) AS model_wins
FROM (SELECT * FROM compared_forecasts QUALIFY run_date = max(run_date) OVER (PARTITION BY market_id, date))
JOIN (SELECT *, 'target_next_day_' || series AS target FROM forward_fill) USING (market_id, date, target)
WHERE actual IS NOT NULL AND pred IS NOT NULL AND filled_value IS NOT NULL
GROUP BY market_id, target
