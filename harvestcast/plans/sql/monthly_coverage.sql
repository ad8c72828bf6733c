-- Observed, filled and empty days per series and month.
-- uses: forward_fill
SELECT
    market_id, series, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS calendar_days,
    sum(1 - was_missing)::INT AS observed_days, (count(filled_value) - sum(1 - was_missing))::INT AS filled_days,
    (count(*) - count(filled_value))::INT AS empty_days, avg(1 - was_missing) AS coverage,
    max(date) FILTER (was_missing = 0) AS last_observed
FROM forward_fill
GROUP BY ALL
