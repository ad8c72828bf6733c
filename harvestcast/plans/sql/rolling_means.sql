-- Trailing means of filled values.
-- uses: forward_fill
SELECT
    market_id, series, date,
    avg(filled_value) OVER (by_day ROWS 2 PRECEDING) AS rolling_mean_3,
    avg(filled_value) OVER (by_day ROWS 6 PRECEDING) AS rolling_mean_7,
    avg(filled_value) OVER (by_day ROWS 13 PRECEDING) AS rolling_mean_14
FROM forward_fill
WINDOW by_day AS (PARTITION BY market_id, series ORDER BY date)
