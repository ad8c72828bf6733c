-- The feature columns that hold nulls, per market.
-- uses: base_features
SELECT
    market_id,
    CASE field
        WHEN 'filled_value' THEN series
        WHEN 'target_value' THEN 'target_next_day_' || series
        ELSE series || '_' || field
    END AS column_name,
    count(*) - count(value) AS null_count, count(*) AS row_count,
    (count(*) - count(value)) / count(*) AS null_share
FROM base_features UNPIVOT INCLUDE NULLS (
    value FOR field IN (
        filled_value, lag_1, lag_7, lag_14, lag_28, rolling_mean_3, rolling_mean_7, rolling_mean_14, target_value
    )
)
WHERE field <> 'target_value' OR starts_with(series, 'price_')
GROUP BY ALL
HAVING count(value) < count(*)
