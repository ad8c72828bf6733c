-- The five targets of every market's days, in long form.
-- uses: lead_targets
SELECT market_id, date, 'target_next_day_' || series AS target, target_value AS actual
FROM lead_targets
JOIN base_series USING (series)
WHERE horizon_days = 1
