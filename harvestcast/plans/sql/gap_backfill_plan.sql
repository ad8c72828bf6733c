-- Gaps of more than seven days, cut at month ends.
-- uses: daily_series
WITH counted AS (
    SELECT *, count(raw_value) OVER (PARTITION BY market_id, series ORDER BY date) AS seen
    FROM daily_series
    QUALIFY count(raw_value) OVER (PARTITION BY market_id, series) > 0
), gaps AS (
    SELECT *, min(date) OVER gap AS gap_start, max(date) OVER gap AS gap_end, count(*) OVER gap AS length
    FROM counted
    WHERE raw_value IS NULL
    WINDOW gap AS (PARTITION BY market_id, series, seen)
)
SELECT market_id, series, min(date) AS from_date, max(date) AS to_date, gap_start, gap_end, length::INT AS gap_days
FROM gaps
WHERE length > 7
GROUP BY market_id, series, gap_start, gap_end, length, date_trunc('month', date)
