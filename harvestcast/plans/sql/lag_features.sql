-- Filled values of earlier days.
-- uses: forward_fill
SELECT
    market_id, series, date,
    lag(filled_value, 1) OVER by_day AS lag_1,
    lag(filled_value, 7) OVER by_day AS lag_7,
    lag(filled_value, 14) OVER by_day AS lag_14,
    lag(filled_value, 28) OVER by_day AS lag_28
FROM forward_fill
WINDOW by_day AS (PARTITION BY market_id, series ORDER BY date)
