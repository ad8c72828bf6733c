-- Values carried forward for up to seven days.
-- uses: daily_series
SELECT
    market_id, series, date,
    last_value(raw_value IGNORE NULLS) OVER (
        PARTITION BY market_id, series ORDER BY date ROWS 7 PRECEDING
    ) AS filled_value,
    (raw_value IS NULL)::TINYINT AS was_missing
FROM daily_series
