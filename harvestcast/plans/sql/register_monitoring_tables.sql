-- The size and dates of every partition of both monitoring tables.
-- uses: market_days
SELECT
    table_name, partition_name, count(*) AS row_count, count(DISTINCT market_id) AS market_count,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT
        'features_actual' AS table_name, 'year=' || year(date) || '/month=' || month(date) AS partition_name,
        market_id, date
    FROM market_days
    UNION ALL SELECT 'predictions_curated', 'run_date=' || run_date, market_id, feature_date FROM forecasts
)
GROUP BY ALL
